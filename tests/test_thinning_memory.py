"""Tests that track thinning holds only one chunk of fixes in memory at a time."""

import gc
import weakref

import numpy as np

from wakeline.analytics import cleaning


def test_chunk_is_freed_with_cyclic_gc_disabled():
    steps = np.arange(200)
    latitude = steps * 1e-4
    latitude_ref = weakref.ref(latitude)
    gc.disable()
    try:
        retained_mask = cleaning._select_retained_fixes(
            steps * 10**7, latitude, steps * 1e-4, steps == 0, 100
        )
        del latitude
        assert latitude_ref() is None
    finally:
        gc.enable()
    assert np.flatnonzero(retained_mask).tolist() == [0, 199]
