"""Compare message passing over block-partitioned edges with dense matrix multiplication."""

import numpy as np
import pytest

from mulewatch.operators import link_blocks
from mulewatch.operators.counterparties import partner_profile
from mulewatch.operators.link_blocks import Superstep
from tests.compare import index_by_key
from tests.samples import make_df


@pytest.mark.parametrize("key, key_type", [(int, "bigint"), (str, "string")])
def test_supersteps_match_matrix_products_and_send_one_row_per_block_pair(
    spark, monkeypatch, thin_slices, key, key_type
):
    edges = {*map(tuple, np.random.default_rng(0).integers(0, 90, (300, 2)).tolist())}
    edges |= {(0, dst) for dst in range(100)} | {(src, 1) for src in range(95)}
    rows = [(key(src), key(dst), 1.0) for src, dst in edges] + [(key(100), None, 1.0)]
    pairs = make_df(
        spark, f"from_acct {key_type}, to_acct {key_type}, amount_sum double", rows
    )
    matrix = np.zeros((101, 101))
    matrix[tuple(zip(*edges))] = 0.85
    matrix /= np.maximum((matrix > 0).sum(axis=1, keepdims=True), 1)
    values = make_df(
        spark,
        f"src {key_type}, value double",
        [(key(acct), float(acct)) for acct in range(101)],
    )

    messages = []
    original = link_blocks.LinkBlocks._meet
    monkeypatch.setattr(
        link_blocks.LinkBlocks,
        "_meet",
        lambda *args: messages.append(args[1]) or original(*args),
    )
    monkeypatch.setattr(link_blocks, "LINKS_PER_BLOCK", (100, 100))
    step = Superstep(lambda state: (state[0], []), lambda _, inflow: [inflow])
    with link_blocks.link_blocks(pairs, partner_profile(pairs), 0.85) as blocks:
        actual = index_by_key(blocks.after([step, step], values, ["value"]), "src")
        assert blocks.count > 2 and messages[1].count() <= blocks.count * (
            blocks.count + 1
        )
    expected = np.arange(101) @ matrix @ matrix
    assert [actual[key(acct)]["value"] for acct in range(101)] == pytest.approx(
        expected.tolist(), rel=1e-12
    )
