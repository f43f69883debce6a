"""Profile jobs checked against a brute-force Python version of the rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plover.functions.profiles import split_objects
from plover.plans import profiles
from plover.session import new_run_dir
from plover.sources.tables import TABLE_SCHEMAS
from tests import profile_reference as ref
from tests.compare import norm


def _rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def _deliveries(spark, root):
    return [(r.line_id, r.received_at, r.body)
            for r in profiles.profile_lines(spark, root).collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_split_objects_cases():
    # Made-up bodies covering each validity rule.
    assert split_objects('{"a": 1}') == ['{"a": 1}']
    assert split_objects(' {"a": 1}\n{"b": [2]}  ') == ['{"a": 1}', '{"b": [2]}']
    assert split_objects('{"a": 1}{"b": 2}') == ['{"a": 1}', '{"b": 2}']
    for bad in ["", "   ", "null", "[1]", '{"a": 1', '{"a": 1} x', '{"a": NaN}',
                '{"a": 1,}', '{"a": 1} /* c */', '"s"', '{"a": 1} 2']:
        assert split_objects(bad) is None, bad


def test_validate_matches_reference(spark, root):
    got = _rows(profiles.validate_profile_json(spark, root))
    exp = []
    for line_id, _, body in _deliveries(spark, root):
        objs = ref.objects(body)
        exp.append((line_id, objs is not None, len(objs) if objs is not None else 0, body))
    assert got == sorted((tuple(norm(v) for v in r) for r in exp), key=repr)


def test_load_matches_reference(spark, root):
    got = _rows(profiles.load_user_profiles(spark, root))
    exp = ref.records(_deliveries(spark, root))
    assert got == sorted((tuple(norm(v) for v in r) for r in exp), key=repr)


def test_upsert_matches_reference_and_is_idempotent(spark, root):
    cur = profiles.upsert_user_profiles(spark, root)
    exp = ref.current(ref.records(_deliveries(spark, root)))
    assert _rows(cur) == sorted((tuple(norm(v) for v in r) for r in exp.values()), key=repr)
    again = profiles.merge_profiles(cur, profiles.kept_records(profiles.profile_lines(spark, root)))
    assert _rows(again) == _rows(cur)


def test_history_closes_each_version(spark, root):
    recs = ref.records(_deliveries(spark, root))
    versions = {}
    for r in recs:
        key = (r[3], r[8])
        if key not in versions or (r[0], r[1]) > (versions[key][0], versions[key][1]):
            versions[key] = r
    by_user = {}
    for (u, t), r in versions.items():
        by_user.setdefault(u, []).append((t, r))
    exp = []
    for u, vs in by_user.items():
        vs.sort()
        for i, (t, r) in enumerate(vs):
            nxt = vs[i + 1][0] if i + 1 < len(vs) else None
            exp.append((u, t, nxt, nxt is None, r[4], r[5], r[6], r[7], r[0]))
    got = _rows(profiles.profile_history_intervals(spark, root))
    assert got == sorted((tuple(norm(v) for v in r) for r in exp), key=repr)


def test_reports_over_current_profiles(spark, root):
    cur = ref.current(ref.records(_deliveries(spark, root)))
    tags = _rows(profiles.explode_profile_tags(spark, root))
    exp_tags = [(u, i, t) for u, r in cur.items() for i, t in enumerate(r[6] or [], start=1)]
    assert tags == sorted((tuple(norm(v) for v in r) for r in exp_tags), key=repr)

    ages = [r[2] for r in cur.values() if r[2] is not None]
    mean = profiles.exact_mean_age(spark, root).first()
    assert mean.n_ages == len(ages) and int(mean.age_sum) == sum(ages)
    assert (mean.mean_age is None) if not ages else abs(mean.mean_age - sum(ages) / len(ages)) < 1e-9

    adults = _rows(profiles.sql_adult_profiles(spark, root))
    exp_adults = [(u, r[1], r[2]) for u, r in cur.items() if r[2] is not None and r[2] >= 18]
    assert adults == sorted((tuple(norm(v) for v in r) for r in exp_adults), key=repr)

    per_prov = {}
    for r in cur.values():
        per_prov[r[4]] = per_prov.get(r[4], 0) + 1
    got = _rows(profiles.global_view_profiles_per_province(spark, root))
    assert got == sorted(((p, n) for p, n in per_prov.items()), key=repr)


def test_conform_is_strict_about_types(spark):
    # Made-up deliveries exercising the type rules of the record binding.
    rows = [(1, dt.datetime(2026, 1, 1), '{"user_id": "7", "age": 4.0, "name": 5, '
                                          '"updated_at": "2026-01-01T00:00:00.5+01:00"}'),
            (2, dt.datetime(2026, 1, 1), '{"user_id": 9223372036854775808, "age": 3000000000, '
                                          '"sex": "F", "updated_at": "2026-01-01"}'),
            (3, dt.datetime(2026, 1, 1), '{"user_id": 8, "age": 31, "province": "X", "x": 1}')]
    df = spark.createDataFrame(rows, "line_id bigint, received_at timestamp, body string")
    got = {r.line_id: r for r in profiles.conform_objects(profiles.profile_objects(df)).collect()}
    assert got[1].user_id is None and got[1].age is None and got[1].name is None
    assert got[1].updated_at == dt.datetime(2025, 12, 31, 23, 0, 0, 500000)
    assert got[2].user_id is None and got[2].age is None and got[2].updated_at is None
    assert (got[3].user_id, got[3].age, got[3].province) == (8, 31, "X")


def test_profile_and_click_user_reports(spark, root):
    from tests.compare import duck_rows
    from plover.plans import clicks_sql

    _, click_rows = duck_rows(clicks_sql.INGEST_CLICK_LOG, root)
    click_users = [r[6] for r in click_rows]
    recs = ref.records(_deliveries(spark, root))
    prof_users = {r[3] for r in recs}
    without = sorted(u for u in click_users if u not in prof_users)
    assert sorted(r.user_id for r in profiles.users_without_profile(spark, root).collect()) == without
    both = sorted(set(click_users) & prof_users)
    assert sorted(r.user_id for r in profiles.users_with_clicks_and_profile(spark, root).collect()) == both

    cur = ref.current(recs)

    def norm_sex(s):
        s = s.strip() if s is not None else None
        return "F" if s in ("F", "f", "女") else "M" if s in ("M", "m", "男") else None

    cells = {}
    for u in click_users:
        if u in cur:
            age = cur[u][2]
            key = (None if age is None else age // 10 * 10, norm_sex(cur[u][3]))
            n, users = cells.get(key, (0, set()))
            users.add(u)
            cells[key] = (n + 1, users)
    exp = sorted(((k[0], k[1], n, len(us)) for k, (n, us) in cells.items()), key=repr)
    got = sorted((tuple(r) for r in profiles.clicks_by_age_band_and_sex(spark, root).collect()), key=repr)
    assert got == exp


def test_history_merge_closes_previous_version(spark, root):
    recs = profiles.kept_records(profiles.profile_lines(spark, root))
    full = profiles.history(recs)
    early = recs.where(F.col("line_id") % 2 == 0)
    late = recs.where(F.col("line_id") % 2 == 1)
    merged = profiles.merge_into_history(profiles.history(early), late)
    assert _rows(merged) == _rows(full)
    assert _rows(profiles.merge_into_history(merged, late)) == _rows(full)


@pytest.mark.parametrize("merge", [profiles.upsert_user_profiles, profiles.profile_history_intervals])
def test_merging_the_same_deliveries_again_changes_nothing(spark, root, merge):
    table = new_run_dir(spark, "merged-twice")
    once = _rows(merge(spark, root, table))
    assert once
    assert _rows(merge(spark, root, table)) == once


def test_last_value_of_a_repeated_field_wins(spark):
    body = '{"user_id": 1, "name": "Ada", "updated_at": "2024-01-01T00:00:00Z", "name": "Eve"} {"user_id": 2}'  # made up
    assert split_objects(body)[1] == '{"user_id": 2}'
    when = dt.datetime(2024, 1, 1)
    row = profiles.kept_records(spark.createDataFrame([(1, when, body)], TABLE_SCHEMAS["profile_lines"])).first()
    assert (row.user_id, row.name) == (1, "Eve")


def test_deliveries_of_another_type_are_refused_before_reading(spark):
    out = new_run_dir(spark, "wrong-type")
    wrong = spark.createDataFrame([("1", "{}")], "line_id string, body string")
    wrong.write.parquet(f"{out}/profile_lines.parquet")
    with pytest.raises(ValueError, match="line_id is string"):
        profiles.conform_profiles(spark, out)
