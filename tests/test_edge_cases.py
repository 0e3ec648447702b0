"""Edge cases built by hand: empty inputs, failing inputs, rounding ties and formats."""

import re

import pytest
from pyspark.sql import functions as F

from tests import plain as P
from voxlake.functions import formats as FM
from voxlake.functions import text as X
from voxlake.functions.time import event_time, local_text
from voxlake.operators import dashboard as D
from voxlake.operators import event_log as EL
from voxlake.operators import event_stats as S
from voxlake.sources.event_files import events, read_event_folder


def test_dashboard_zero_row_for_missing_folder(spark, tmp_path):
    files = read_event_folder(spark, str(tmp_path / "no-such-folder"))
    ev = events(files, ["timestamp", "request_id", "length", "speed", "pitch",
                        "voice_selection", "emotion_selected", "language_selected"], keep=())
    (row,) = P.rows(D.dashboard_report(ev))
    assert row == {"total_requests": 0, "avg_text_length": 0.0, "avg_speed": None, "avg_pitch": None,
                   "voice_breakdown": {}, "emotion_breakdown": {}, "language_breakdown": {},
                   "recent_request_ids": []}


def _log(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")


def test_legacy_log_fails_on_a_line_that_is_not_an_object(spark):
    # Made-up log lines for the test; the third one is deliberately broken.
    log = _log(spark, ['{"request_id": "a", "length": 3}', "   ", '{"request_id": "b", "len'])
    with pytest.raises(Exception):
        EL.log_report(log).collect()


def test_legacy_log_report_of_an_empty_log(spark):
    (row,) = P.rows(EL.log_report(_log(spark, ["", "  \t"])))
    assert row == {"position": 0, "line_no": None, "request_id": None, "text": None,
                   "timestamp": None, "total_requests": 0, "avg_text_length": 0.0}


def test_duplicate_runs_in_the_log(spark):
    same = '{"request_id": "x"}'
    log = _log(spark, [same, same, "", same, '{"request_id": "y"}', same])
    got = sorted((r["line_no"], r["previous_line_no"]) for r in EL.log_duplicates(log).collect())
    assert got == [(2, 1), (4, 2)]


def test_previous_line_crosses_chunks(spark):
    same = '{"request_id": "x"}'
    log = spark.createDataFrame([(5, same), (250_000, same), (250_001, "")], "line_no long, line string")
    lines = EL.kept_lines(log)
    got = [(r["line_no"], r["previous_line_no"]) for r in EL.previous_kept_line(lines, chunk=1000).collect()]
    assert sorted(got, key=lambda x: x[0]) == [(5, None), (250_000, 5)]


def test_chunks_are_ordered_by_number_alone(spark):
    lines = EL.previous_kept_line(EL.kept_lines(_log(spark, ["{}", "{}"])))
    plan = lines._jdf.queryExecution().analyzed().toString()
    assert re.findall(r"lag\((\w+)#\d+L?, -1, null\) windowspecdefinition\(_chunk#\d+L? ASC", plan) == ["_chunk"]


@pytest.mark.parametrize("n,label", [(1023, "1023 B"), (1024, "1.0 KB"), (1152, "1.12 KB"),
                                     (76800, "75.0 KB"), (1048575, "1024.0 KB"), (1048576, "1.0 MB"),
                                     (1049600, "1.0 MB"), (0, "0 B")])
def test_size_labels(spark, n, label):
    assert spark.range(1).select(FM.size_label(F.lit(n))).first()[0] == label


def test_half_even_means_on_ties(spark):
    df = spark.createDataFrame([(1125, 1000), (2675, 1000), (1145, 1000), (5, 2), (7, 2)], "s long, n long")
    got = [r[0] for r in df.select(FM.round_mean("s", "n", 2)).collect()]
    assert got == [1.12, 2.68, 1.14, 2.5, 3.5]


def test_word_rules(spark):
    # Made-up text for the test: punctuation, accents, a final newline.
    df = spark.createDataFrame([("The the cat. an été dog\n",)], "text string")
    got = {r["word"]: r["frequency"] for r in S.word_frequency(df).collect()}
    assert got == {"the": 2, "dog\n": 1}


def test_length_buckets_and_minutes(spark):
    df = spark.createDataFrame([(0.0, 0), (59.9, 49), (60.0, 50), (None, 99), (1.0, None)],
                               "timestamp double, length int")
    hist = {r["length_bucket"]: r["count"] for r in S.length_distribution(df).collect()}
    assert hist == {0: 2, 1: 2, None: 1}
    mins = sorted(r["count"] for r in S.minute_counts(df).collect())
    assert mins == [1, 3]


def test_time_formats(spark):
    row = spark.range(1).select(
        local_text(event_time(F.lit(1762778684.8)), "Asia/Kolkata", "yyyy-MM-dd HH:mm:ss").alias("d"),
        local_text(event_time(F.lit(1762778684.8)), "Asia/Kolkata", "h:mm:ss a").alias("t")).first()
    assert (row["d"], row["t"]) == ("2025-11-10 18:14:44", "6:14:44 PM")


def test_previews_and_trimming(spark):
    fifty, more = "x" * 50, "y" * 51
    row = spark.range(1).select(X.preview(F.lit(fifty)).alias("a"), X.preview(F.lit(more)).alias("b"),
                                X.trim_unicode(F.lit("　 hi ﻿")).alias("c")).first()
    assert (row["a"], row["b"], row["c"]) == (fifty, "y" * 50 + "...", "hi")


def test_speech_rate_truncates(spark):
    got = [r[0] for r in spark.createDataFrame([(0.5,), (1.15,), (2.0,)], "s double")
           .select(FM.words_per_minute("s")).collect()]
    assert got == [100, 229, 400]


def test_voice_resolution_cases(spark):
    from voxlake.operators.voices import resolve_voices, voice_catalog
    voices = spark.createDataFrame([(0, "v.ada", "Ada"), (1, "v.bruno", "Bruno"), (2, None, None),
                                    (3, "v.empty", "")], "voice_index int, voice_id string, voice_name string")
    asked = spark.createDataFrame([("male",), ("BRUNO",), ("neutral",), ("",), ("voice2",), ("Female",)],
                                  "requested_voice string")
    got = {r["requested_voice"]: (r["voice_index"], r["voice_id"], r["voice_name"], r["gender"])
           for r in resolve_voices(asked, voice_catalog(voices)).collect()}
    assert got == {"male": (0, "v.ada", "Ada", "female"), "BRUNO": (1, "v.bruno", "Bruno", "male"),
                   "neutral": (0, "v.ada", "Ada", "female"), "": (0, "v.ada", "Ada", "female"),
                   "voice2": (2, "2", "Voice2", "female"), "Female": (0, "v.ada", "Ada", "female")}


def test_empty_voice_catalog_is_rejected(spark):
    from voxlake.operators.voices import resolve_voices, voice_catalog
    empty = spark.createDataFrame([], "voice_index int, voice_id string, voice_name string")
    asked = spark.createDataFrame([("female",)], "requested_voice string")
    with pytest.raises(ValueError):
        resolve_voices(asked, voice_catalog(empty))
