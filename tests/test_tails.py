"""Tests for merging incoming bars into a single symbol's tail state."""

import numpy as np
import pandas as pd

from barloom.streaming import tails


class FakeGroupState:
    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_update_tail_state_keeps_latest_versions_without_sorting_dataframes(
    monkeypatch,
):
    rng = np.random.default_rng(1)
    ordering_columns = {
        "instant": rng.integers(-20, 20, 300),
        "issued": rng.integers(0, 3, 300),
    }
    ordering_columns["version_id"] = 2**62 + rng.permutation(300)
    versions_pdf = pd.DataFrame(
        {
            "symbol": "A",
            **ordering_columns,
            **{name: rng.random(300) for name in tails.OHLCV_COLUMNS},
        }
    )
    expected_pdf = tails._get_latest_versions(versions_pdf, 8).reset_index(drop=True)
    state = FakeGroupState()
    monkeypatch.setattr(pd.DataFrame, "sort_values", None)
    assert not list(
        tails._update_tail_state(
            ("A",),
            iter([versions_pdf.assign(issued=tails._STORED_ISSUED_SENTINEL)]),
            state,
            8,
        )
    )
    list(
        tails._update_tail_state(
            ("A",), iter([versions_pdf[:1], versions_pdf[1:200]]), state, 8
        )
    )
    (tail_pdf,) = tails._update_tail_state(("A",), iter([versions_pdf[150:]]), state, 8)
    pd.testing.assert_frame_equal(tail_pdf, expected_pdf, check_exact=True)
