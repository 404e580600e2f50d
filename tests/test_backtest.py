"""The walk-forward backtest trains on what was known at each cutoff and tests on the week after it."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
from cardwatch.plans import backtest


def test_cutoffs_start_after_four_weeks_and_end_with_the_last_event():
    found = backtest.cutoffs(datetime(2025, 3, 3, 7), datetime(2025, 4, 14))
    assert found == [datetime(2025, 3, 31), datetime(2025, 4, 7), datetime(2025, 4, 14)]
    assert backtest.cutoffs(datetime(2025, 3, 3), datetime(2025, 3, 30)) == []
