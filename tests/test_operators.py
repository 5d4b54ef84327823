"""Generic operators against naive versions on generated rows, including odd ones."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from reelgrid.operators.relational import drop_repeated_keys, pick_one_per_key
from reelgrid.session import shared_root
from reelgrid.operators.relational import row_differences
from reelgrid.operators.similarity import minhash_bands
from reelgrid.plans import films

keys = st.one_of(st.none(), st.integers(min_value=-3, max_value=5))
rows = st.lists(st.tuples(keys, st.sampled_from(["a", "b", "", "c", "B"])), max_size=25)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_drop_repeated_keys_matches_naive(spark, data):
    df = spark.createDataFrame(data, "k bigint, v string")
    got = Counter(tuple(r) for r in drop_repeated_keys(df, ["k"]).collect())
    counts = Counter(k for k, _ in data)
    want = Counter((k, v) for k, v in data if counts[k] == 1)
    assert got == want


@settings(max_examples=10, deadline=None)
@given(rows)
def test_pick_is_one_of_the_groups_and_ignores_partitioning(spark, data):
    df = spark.createDataFrame(data, "k bigint, v string")
    one = {r.k: r.v for r in pick_one_per_key(df, "k", "v").collect()}
    other = {r.k: r.v for r in pick_one_per_key(df.repartition(3).orderBy("v"), "k", "v").collect()}
    assert one == other
    assert set(one) == {k for k, _ in data}
    for k, v in one.items():
        assert (k, v) in set(data)


def test_shared_root_is_the_session_setting(spark):
    assert shared_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_pick_is_roughly_uniform_over_seeds(spark):
    df = spark.createDataFrame([(1, g) for g in ("Action", "Comedy", "Other")], "k bigint, v string")
    picks = Counter()
    for seed in range(120):
        picks[pick_one_per_key(df, "k", "v", seed=seed).first().v] += 1
    assert set(picks) == {"Action", "Comedy", "Other"}
    assert all(20 <= n <= 60 for n in picks.values())


def test_row_differences_counts_copies_and_tells_nulls_apart(spark):
    schema = "a string, b string, c double"
    before = spark.createDataFrame([("x", None, 0.0), ("same", "s", 1.5), ("same", "s", 1.5), ("same", "s", 1.5)], schema)
    after = spark.createDataFrame([(None, "x", 0.0), ("same", "s", 1.5), ("new", "n", None)], schema)
    assert tuple(row_differences(before, after).first()) == (4, 3, 3, 2)
    assert tuple(row_differences(before, before).first()) == (4, 4, 0, 0)
    assert tuple(row_differences(before.limit(0), after).first()) == (0, 3, 0, 3)


def test_row_differences_exchanges_no_texts(spark):
    rows = spark.createDataFrame([(1, "text")], "id int, name string")
    plan = row_differences(rows, rows)._jdf.queryExecution().optimizedPlan().toString()
    assert all("name" not in line for line in plan.splitlines() if "Aggregate" in line)


def test_min_hashes_need_no_exchange(spark):
    sets = spark.createDataFrame([(1, [5, 7, 9]), (2, [5, 7, 9]), (3, [-4]), (4, [])], "k int, sh array<bigint>")
    bands = minhash_bands(sets, "k", "sh", 4, 2)
    assert "Exchange" not in bands._jdf.queryExecution().executedPlan().toString()
    keys = {}
    for row in bands.collect():
        keys.setdefault(row.k, []).append(row.bkey)
    assert keys[1] == keys[2] and len(set(keys[1])) == 4 and set(keys) == {1, 2, 3} and not set(keys[1]) & set(keys[3])


def test_fact_counts_dealt_out_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(films, "ROWS_PER_TASK", 2)
    facts = {
        "genres": spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (1, ""), (None, "a"), (9, "a")], "id bigint, genre string"),
        "crew": spark.createDataFrame([(1, "Director", "a"), (1, "Writer", "a"), (2, "a", None), (2, None, "a")], "id bigint, role string, name string"),
    }
    found = films.film_fact_counts(spark.createDataFrame([(1,), (2,), (3,)], "id bigint"), facts)
    assert {tuple(r) for r in found.collect()} == {(1, 3, 2), (2, 0, 2), (3, 0, 0)}
