"""Tests for multi-hop routing of packets to buckets and for finding keys shared between texts."""

from collections import defaultdict
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import packets
from footfall.llm.cluster import prepare_workers
from footfall.llm.packets import ShuffleRouter, records_of
from footfall.llm.shared_keys import find_shared_keys
from tests.support import assert_same_rows, create_df, collect_sorted_rows

RECORD_DTYPE = np.dtype([("number", "<i8")])


@pytest.mark.parametrize("fan_out", [3, 100])
def test_routes_every_record_to_its_bucket_within_fan_out_limit(spark, fan_out):
    prepare_workers(spark)
    router = ShuffleRouter(RECORD_DTYPE, itemgetter("number"), 20, fan_out)
    batches = list(
        map(partial(records_of, RECORD_DTYPE), np.arange(3000).reshape(30, -1))
    )
    packet_tables = list(map(router.pack, batches))
    assert max(map(len, packet_tables)) <= fan_out
    assert [router.pack(records[::-1])["bucket"] for records in batches] == [
        table["bucket"] for table in packet_tables
    ]
    delivered = collect_sorted_rows(
        router.delivered(spark.createDataFrame(pa.concat_tables(packet_tables)))
    )
    actual = [
        (bucket, number)
        for bucket, payload in delivered
        for number in np.frombuffer(payload, "<i8").tolist()
    ]
    assert_same_rows(actual, [(number % 20, number) for number in range(3000)])


def test_finds_only_keys_present_in_multiple_texts(spark, monkeypatch):
    def extract_keys(texts: pa.Array) -> tuple[np.ndarray, ...]:
        occurrences = [
            (i, int(key), 0)
            for i, text in enumerate(texts.to_pylist())
            for key in text.split()
        ]
        return tuple(np.array(occurrences).T.copy())

    prepare_workers(spark)
    monkeypatch.setattr(packets, "BUCKET_RECORDS", 100)
    keys_by_text = [
        [-1] * (n % 3 == 0) + [n // 2 if n < 100 else 7 * n % 250, 1000 + n] * 2
        for n in range(300)
    ]
    text_ids_by_key = defaultdict(set)
    for text_id, keys in enumerate(keys_by_text):
        for key in keys:
            text_ids_by_key[key].add(text_id)
    texts_df = create_df(
        spark,
        "text_id bigint, text string",
        [(n, " ".join(map(str, keys))) for n, keys in enumerate(keys_by_text)],
    )
    expected = [
        (key, text_id, 0)
        for text_id, keys in enumerate(keys_by_text)
        for key in keys
        if len(text_ids_by_key[key]) > 1
    ]
    assert_same_rows(
        collect_sorted_rows(
            find_shared_keys(texts_df.repartition(4), extract_keys, 1300)
        ),
        expected,
    )
