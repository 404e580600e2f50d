"""Secrets in texts: candidate strings judged by a random forest.

Anything long, without white space and with a digit is a candidate: keys, but also
hashes, identifiers, links and numbers. So is every value that follows a credential
word and = or :, whatever its length and characters. The forest learns from labelled findings
which of them are credentials, by shape and by the words around them.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.text import byte_slices
from cardwatch.llm.trees import Trees, forest

MARK = "[secret]"
LIKELY = 0.5
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.@-])(?=[A-Za-z+/_.@-]*[0-9])[A-Za-z0-9+/_.@-]{12,}")
_LABELLED = re.compile(
    r"(?:(?<!com)pass(?:word|wd|phrase|code)?|pwd|secret|token|auth(?:orization)?|bearer|credential|(?:api|access|private|secret)[-_ ]?key)s?(?:[-_]\w+)?"
    r"[\"']?[ \t]*(?:=>|[:=])[ \t]*(?:[\"']?(?:bearer|basic)[ \t]+)?"
    r"(?:\"((?:[^\"\\\n]|\\.)+)\"|'((?:[^'\\\n]|\\.)+)'|[\"']?((?:[^\s\"']|[\"'](?=\w))+))", re.I)
#: The password of a link such as scheme://user:password@host.
_IN_LINK = re.compile(r"(?<=://)[^\s/:@]{1,64}:([^\s/@]{1,128})@")
_AROUND = 24
_SECRET_WORDS = re.compile(r"pass(?:word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|private.?key|auth|bearer|credential", re.I)
_PLAIN_WORDS = re.compile(r"commit|sha|md5|uuid|checksum|digest|version|revision|card|phone|order|isbn|example|mail", re.I)
#: Letter pairs that are frequent in words and rare in random strings.
_WORD_PAIRS = set("th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce li ch".split())


def describe(text: str, begin: int, end: int) -> list[float]:
    """The inputs of the forest for the candidate at ``begin`` to ``end`` of a text."""
    found, before, after = text[begin:end], text[max(0, begin - _AROUND):begin], text[end:end + _AROUND]
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in found]
    n, share = len(found), Counter(kinds)
    turns = Counter(a + b for a, b in zip(kinds, kinds[1:]) if a != b)
    entropy = -sum(k / n * math.log2(k / n) for k in Counter(found).values())
    pairs = sum(a + b in _WORD_PAIRS for a, b in zip(found.lower(), found.lower()[1:])) / max(n - 1, 1)
    return [
        n, entropy, pairs, *(share[k] / n for k in "duls"), sum(turns.values()) / n, (turns["dl"] + turns["ld"]) / n, (turns["du"] + turns["ud"]) / n,
        found.count("/"), found.count("."), found.count("-"), "@" in found, len(re.match("[A-Za-z]*", found)[0]),
        all(c in "0123456789abcdefABCDEF" for c in found), bool(_SECRET_WORDS.search(before)), bool(_PLAIN_WORDS.search(before + after)),
        before.rstrip("\"' ").endswith(("=", ":")), before.endswith(("/", "?", "&")), found.startswith("AKIA"), found[:4] in ("ghp_", "xoxb", "sk_l", "glpa"),
        before.endswith(("\"", "'")), before.rstrip("\"' ").endswith("="), found[0] in "<{$*[(", " " in found,
        text[end:end + 1] == "@", bool(re.search(r"\w[(.][\w\"')]*[(.\[]|\(\)|\w\(", found)), found.isdigit(), found.isalpha() and found[1:].islower(),
        before[-1:] == " " and found[:1].isupper(),
    ]


def candidates(text: str) -> list[tuple[int, int]]:
    """Begin and end of every string of a text that may be a secret; one may lie inside another."""
    found = {(m.start(), m.start() + len(m[0].rstrip(".-"))) for m in _CANDIDATE.finditer(text)}
    found = {(a, b) for a, b in found if b - a >= 12}
    for m in _LABELLED.finditer(text):
        a, b = m.span(m.lastindex)
        found.add((a, a + len(text[a:b].rstrip(".,;")) if m.lastindex == 3 else b))
    found.update(m.span(1) for m in _IN_LINK.finditer(text))
    return sorted(((a, b) for a, b in found if b > a), key=lambda x: (x[0], -x[1]))


def example_findings(count: int = 4000, seed: int = 11) -> list[tuple[str, int, int, int]]:
    """Labelled findings (text, begin, end, label) drawn from the public formats of keys and of their look-alikes."""
    draw = random.Random(seed)
    low, hexa, up = "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    both = low + low.upper() + "0123456789"
    some = lambda letters, n: "".join(draw.choice(letters) for _ in range(n))
    word = lambda: "".join(draw.choice(sorted(_WORD_PAIRS)) for _ in range(draw.randint(1, 4)))
    named = ["password=", "passwd: ", 'token = "', "secret=", "api_key: ", "Authorization: Bearer ", "access_key=", "pwd=", "auth_token='"]
    keys = [
        lambda: ("", "AKIA" + some(up, 16)), lambda: ("", "ghp_" + some(both, 36)), lambda: ("", "xoxb-" + some("0123456789", 11) + "-" + some(both, 24)),
        lambda: (draw.choice(named), some(hexa, draw.choice([16, 18, 20, 32, 40, 64]))), lambda: (draw.choice(named), some(both, draw.randint(14, 44))),
        lambda: ("", "sk_live_" + some(both, 24)),
        lambda: (draw.choice(named), word() + some("0123456789", draw.randint(1, 4))), lambda: (draw.choice(named), some(draw.choice([low, low + low.upper()]), draw.randint(16, 40))),
        lambda: (draw.choice(named), some(both + "!#$%&*?^", draw.randint(6, 24))), lambda: (draw.choice(named), word() + draw.choice("!#$@") + some(both, draw.randint(2, 8))),
        lambda: (draw.choice(["password=", 'secret = "', "pwd='", 'token = "']), word() + word() + word() + word()),
        lambda: (f"{draw.choice(['postgres', 'mysql', 'redis', 'https', 'amqp'])}://{word()}:", draw.choice([word() + some(both, 4), some(both, 12), some(both + "!#$", 9), word() + word()]) + "@")]
    others = [
        lambda: (draw.choice(["", "commit ", "sha1: ", "checksum ", "md5="]), some(hexa, draw.choice([32, 40, 64]))),
        lambda: (draw.choice(["", "id ", "uuid: "]), "-".join(some(hexa, n) for n in (8, 4, 4, 4, 12))),
        lambda: ("", some("0123456789", draw.randint(12, 19))), lambda: ("", ".".join(str(draw.randint(100, 255)) for _ in range(4))),
        lambda: ("", f"{word()}.{draw.randint(1, 99)}@{word()}{draw.randint(1, 9)}.example.com"),
        lambda: ("http://", f"{word()}.example.com/{word()}/{draw.randint(1, 9999)}"), lambda: ("/", f"{word()}/{word()}/{word()}_{draw.randint(1, 99)}.txt"),
        lambda: ("", f"{word()}{word()}{word()}{draw.randint(1, 2050)}"), lambda: ("", f"20{draw.randint(10, 30)}-0{draw.randint(1, 9)}-1{draw.randint(0, 9)}T10-00-00"),
        lambda: (draw.choice(["password: ", "the secret: ", "token: ", "auth: "]), draw.choice("the a your is it not never required optional string none see to keep use".split())),
        lambda: (draw.choice(named), draw.choice(["None", "null", "true", "false", "<password>", "${TOKEN}", "********", "{{ secret }}", "[hidden]", "<your-key>"])),
        lambda: (draw.choice(["tokens: ", "max_tokens=", "token: ", "auth: ", "secrets = "]), str(draw.randint(0, 99999))),
        lambda: (draw.choice(["Secret: ", "The Secret: ", "Password: ", "Token: "]), (word() + word()).capitalize()),
        lambda: (draw.choice(["token = ", "password = ", "secret=", "api_key = "]), draw.choice(["{}.{}.get(\"{}", "{}({}.{})", "{}.{}[\"{}", "get_{}({}_{})", "{}.{}.{}()"]).format(word(), word(), draw.choice([word(), word().upper()])))]
    out = []
    for k in range(count):
        lead, found = draw.choice(others if k % 2 else keys)()
        before = " ".join(word() for _ in range(4)) + " " + lead
        tail = "db.example.com/" if found.endswith("@") and "://" in lead else ""
        found = found[:-1] if tail else found
        text = before + found + "@" * bool(tail) + tail + (lead[-1] if lead.endswith(("'", '"')) else "") + " " + word()
        if (len(before), len(before) + len(found)) in candidates(text):
            out.append((text, len(before), len(before) + len(found), 1 - k % 2))
    return out


def train(findings: list[tuple[str, int, int, int]]) -> Trees:
    """Fit the forest on labelled findings (text, begin, end, 1 for a secret)."""
    return forest(np.array([describe(t, a, b) for t, a, b, _ in findings], float), np.array([y for *_, y in findings], float))


def _judged(texts: list[str], model: Trees) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    spans = [(i, a, b) for i, text in enumerate(texts) for a, b in candidates(text)]
    if not spans:
        return spans, np.empty(0)
    chance = model.total(np.array([describe(texts[i], a, b) for i, a, b in spans], float))
    kept, last = [], (-1, 0)
    for k, (i, a, b) in enumerate(spans):
        if (i, b) > last:  # else it lies inside a secret
            kept.append(k)
            last = (i, b) if chance[k] >= LIKELY else last
    return [spans[k] for k in kept], chance[kept]


def find_secrets(docs: DataFrame, model: Trees) -> DataFrame:
    """Every candidate of every whole text: doc_id, begin, end (code points), score and is_secret.

    Null and empty texts have no candidates; other columns are ignored. Repeated rows repeat their findings,
    and an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in byte_slices(batch.column(1)):
                spans, chance = _judged([t or "" for t in batch.column(1).slice(a, b - a).to_pylist()], model)
                at, begin, end = (np.array(x, np.int64) for x in (zip(*spans, strict=True) if spans else ((), (), ())))
                yield pa.record_batch([batch.column(0).take(pa.array(at + a)), pa.array(begin), pa.array(end), pa.array(chance), pa.array(chance >= LIKELY)],
                                      ["doc_id", "begin", "end", "score", "is_secret"])

    schema = "doc_id long, begin long, end long, score double, is_secret boolean"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def mask_secrets(docs: DataFrame, model: Trees) -> DataFrame:
    """The same rows and columns, repeated rows included, with every secret in ``text`` replaced by a mark; null texts stay null."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in byte_slices(batch.column(place)):
                part = batch.slice(a, b - a)
                texts = part.column(place).to_pylist()
                spans, chance = _judged([t or "" for t in texts], model)
                parts: dict[int, list] = {}
                for (i, begin, end), p in zip(spans, chance, strict=True):
                    if p >= LIKELY:
                        parts.setdefault(i, []).append((begin, end))
                for i, found in parts.items():
                    # A secret that begins inside another one is cut with it.
                    stops, pieces = [0, *np.maximum.accumulate([end for _, end in found]).tolist()], []
                    for (begin, _), stop in zip(found, stops):
                        if begin >= stop:
                            pieces.append(texts[i][stop:begin])
                    texts[i] = MARK.join([*pieces, texts[i][stops[-1]:]])
                yield part.set_column(place, part.schema.field(place), pa.array(texts, part.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)
