"""Job properties beyond their rows: reruns, side lists and write safety."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from plover.plans import clicks, words
from plover.session import new_run_dir


def test_ingest_rerun_adds_no_rows(spark, sf0001):
    out = new_run_dir(spark, "ingest-rerun")
    log = clicks.raw_click_log(spark, sf0001)
    first = clicks.ingest(log, out, batch="b1")
    once = clicks.ingested_clicks(spark, out).count() + clicks.ingested_quarantine(spark, out).count()
    second = clicks.ingest(log, out, batch="b1")
    twice = clicks.ingested_clicks(spark, out).count() + clicks.ingested_quarantine(spark, out).count()
    assert once == twice == first["rows_read"] == log.count()
    assert first == second
    assert first["rows_read"] == (first["accepted"] + first["malformed"] + first["bad_ts"]
                                  + first["bad_user"])


def test_side_table_of_words_with_h(spark, sf0001):
    occurrences = words.split_words(spark, sf0001)
    total, matches = words.gather_words_with(occurrences, "h", new_run_dir(spark, "words"))
    every = [tuple(r) for r in occurrences.collect()]
    assert total == len(every)
    assert sorted(map(tuple, matches.collect())) == sorted(r for r in every if "h" in r[-1])


def test_side_table_without_words(spark, sf0001):
    none = words.split_words(spark, sf0001).where("word = ''")
    total, matches = words.gather_words_with(none, "h", new_run_dir(spark, "words"))
    assert (total, matches.count()) == (0, 0)


def test_text_writer_refuses_existing_folder(spark, sf0001):
    out = new_run_dir(spark, "copy")
    lines = words.corpus(spark, sf0001).select("line")
    words.copy_lines(lines, out, 3)
    assert sorted(r.line for r in words.read_lines(spark, out).collect()) == \
        sorted(r.line for r in lines.collect())
    with pytest.raises(PySparkException):
        words.copy_lines(lines, out, 3)


def test_strict_parse_fails_on_malformed_line(spark, sf0001):
    assert clicks.parse_click_fields(spark, sf0001).where("NOT is_well_formed").count() > 0
    with pytest.raises(PySparkException):
        clicks.parse_click_fields(spark, sf0001, strict=True).collect()


def test_province_filter_is_exact_text(spark, sf0001):
    import unicodedata
    typed = clicks.clicks_table(spark, sf0001)
    name = typed.groupBy("province").count().orderBy("count", ascending=False).first().province
    exact = clicks.clicks_for_province(spark, sf0001, name)
    assert exact.count() == typed.where(typed.province == name).count()
    assert {r.province for r in exact.collect()} == {name}
    for variant in {name.lower(), unicodedata.normalize("NFD", name)} - {name}:
        got = clicks.clicks_for_province(spark, sf0001, variant)
        assert got.count() == typed.where(typed.province == variant).count()
