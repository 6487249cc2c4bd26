"""Compare find_shared_keys with a Python count, using a hot key in a third of the entries."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

from creditforge.llm.shared_keys import find_shared_keys
from creditforge.llm.words import RaggedArray
from tests.support import assert_same_rows


def test_returns_each_shared_key_entry_once(spark):
    rng = random.Random(1)
    key_pool = [
        -(2**63),
        2**63 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(2_000)),
    ]
    keys = [
        rng.choices(key_pool + [0] * 1_000, k=rng.randrange(6)) for _ in range(1_000)
    ]
    df = spark.createDataFrame(
        pa.table({"id": range(len(keys)), "keys": keys})
    ).repartition(5)
    entries = [(key, id_) for id_, row_keys in enumerate(keys) for key in row_keys]
    counts = Counter(key for key, _ in entries)
    result = find_shared_keys(
        df, lambda batch: RaggedArray.of_lists(batch["keys"]), len(entries)
    )
    assert_same_rows(
        result.collect(), [entry for entry in entries if counts[entry[0]] > 1]
    )
