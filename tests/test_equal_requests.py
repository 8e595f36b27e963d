"""Requests that ask the same thing share one answer."""

from __future__ import annotations

from builders import pitch, raw_frame
from support import rows_of_spark

from pitchspark.operators.cleaning import clean_pitches
from pitchspark.plans import requests as plans
from pitchspark.schema import REPORT_REQUEST_SCHEMA


def test_equal_requests_are_answered_once(spark):
    rows = [pitch(pitch_type=t, plate_x=i / 10) for i in range(20) for t in ("FF", "SL", "CH")]
    clean = clean_pitches(raw_frame(spark, rows))
    codes = [["SL", "FF"], ["FF", "SL", "FF"], None, [], ["FF"], [""], [None, "FF"]]
    asked = [(i, None, 1, 2023, "All", c, "all", 30, "uso_pct") for i, c in enumerate(codes)]
    asked += [(10, None, 1, 2023, "Left (L)", None, "all", 30, "uso_pct"), (11, None, 2, 2023, "All", None, "all", 30, "uso_pct")]
    asked = spark.createDataFrame(asked, REPORT_REQUEST_SCHEMA)
    seen = []

    def report(requests, clean):
        seen.append(requests.count())
        return plans.request_pitch_metrics(requests, clean)

    assert rows_of_spark(plans.answer_once(report, asked, clean)) == rows_of_spark(
        plans.request_pitch_metrics(asked, clean)
    )
    assert seen == [7]
    options = ("result_filter", "max_pitches")
    assert rows_of_spark(plans.answer_once(plans.request_locations, asked, clean, options)) == rows_of_spark(
        plans.request_locations(asked, clean)
    )
