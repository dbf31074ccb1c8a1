"""The bounded filter in front of joins."""

import numpy as np

from crawlkb.llm import membership


def test_a_filter_of_few_values_takes_little_room():
    held = np.zeros(membership.BITS // 8, np.uint8)
    values = np.random.default_rng(3).integers(0, membership.BITS, 500)
    np.bitwise_or.at(held, values >> 3, np.uint8(1) << (values & 7).astype(np.uint8))
    few = membership.folded(held, 500)
    at = values % (8 * len(few))
    assert len(few) <= 16 * 1024 and ((few[at >> 3] >> (at & 7)) & 1).all()
    assert np.bitwise_count(few).sum() <= 500
    assert len(membership.folded(held, membership.BITS // 100)) == len(held)
