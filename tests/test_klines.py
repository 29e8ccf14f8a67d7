"""Tests for reading landed klines. The malformed payloads are synthetic."""

import json
import os

import pytest
from pyspark.sql import functions as F

from candlemill.operators.quality import landed_coverage
from candlemill.schemas import KLINE_LINES
from tests.support import START, timestamp_at, make_dataframe, to_pandas

VALID_PAYLOAD = '[1704067200123,"1.5","2.5","0.5","2.0","10.0",1704067259999,"20.0",7,"4.0","8.0","0"]'


def make_payload_with_item(index, value):
    items = json.loads(VALID_PAYLOAD)
    items[index] = value
    return json.dumps(items)


def lines(spark, payloads):
    return make_dataframe(
        spark,
        [(i, "AB", START, payload) for i, payload in enumerate(payloads)],
        KLINE_LINES,
    )


PAYLOADS_BY_REJECTION_REASON = {
    None: [
        VALID_PAYLOAD,
        f" {VALID_PAYLOAD.replace(',', ' ,\n')}\t",
        VALID_PAYLOAD.replace('"', ""),
        make_payload_with_item(0, "1704067200123"),
        make_payload_with_item(1, "15e-1"),
        make_payload_with_item(4, "0"),
        make_payload_with_item(7, "n/a"),
        make_payload_with_item(11, {"any": ["thing"]}),
        make_payload_with_item(6, 10**1_200),
        make_payload_with_item(11, [f'",{10**1_200},', {"n": -(10**1_200)}]),
        VALID_PAYLOAD.replace('"1.5"', "1." + "5" * 1_200),
    ],
    "not_array": [
        None,
        "",
        "null",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + "]",
        VALID_PAYLOAD + " junk",
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace('"1.5"', "NaN"),
        VALID_PAYLOAD.replace(",7,", ",07,"),
        VALID_PAYLOAD.replace(",7,", f",0{10**1_200},"),
        '{"status": 429}',
        "<html>" + "down " * 14_000,
    ],
    "field_count": ["[]", "[1]", VALID_PAYLOAD[:-1] + ',"0"]', f"[{VALID_PAYLOAD}]"],
    "malformed": [
        *(
            make_payload_with_item(2, value)
            for value in ("", "1.2.3", "12,5", "—", "1d", "0x1p3", True, [1])
        ),
        make_payload_with_item(0, 1.5),
        make_payload_with_item(0, 10**17),
        make_payload_with_item(3, "1e999"),
        make_payload_with_item(3, 10**1_200),
        make_payload_with_item(3, "n/a").replace('"1.5"', "null"),
    ],
    "missing": [
        make_payload_with_item(0, None),
        *(make_payload_with_item(5, value) for value in (None, "NaN", "-INFINITY")),
    ],
}


def test_landed_coverage_ignores_duplicate_klines(spark):
    def estimate_coverage(n_lines, n_partitions):
        time_col = F.timestamp_seconds(
            F.col("id") * (2 * n_partitions + 1) % 5_000 * 60
        ).alias("time")
        klines_df = spark.range(0, n_lines, 1, n_partitions).select(
            F.lit("AB").alias("symbol"), time_col
        )
        return landed_coverage(klines_df).first().n_minutes

    assert (
        estimate_coverage(5_000, 1)
        == estimate_coverage(15_000, 8)
        == pytest.approx(5_000, rel=0.05)
    )
