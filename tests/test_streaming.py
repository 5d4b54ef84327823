"""Streaming jobs: drained results equal the batch results, across stops and restarts."""

import time

from pyspark.sql import functions as F
from reelgrid.plans.marts import movies_by_year_theme
from reelgrid.plans.staging import stg_movies, stg_theme_singles
from reelgrid.sources.tables import load, load_raw
from reelgrid.streaming import feed as sfeed
from tests.helpers import assert_same_rows


def _land(spark, root, landing, names):
    f = load(spark, root, "movie_feed")
    for name in names:
        f.where(F.col("source_file") == name).coalesce(1).write.mode("append").parquet(landing)


def _exports(spark, root):
    return sorted(r.source_file for r in load(spark, root, "movie_feed").select("source_file").distinct().collect())


def _stop_after_first_batch(query):
    deadline = time.time() + 120
    while query.lastProgress is None and time.time() < deadline:
        time.sleep(0.2)
    query.stop()


def test_year_theme_counts_retract_repeated_ids(spark, sf01, odd, scratch):
    for i, root in enumerate((sf01, odd)):
        landing, state, ck = f"{scratch}/{i}/landing", f"{scratch}/{i}/state", f"{scratch}/{i}/ck"
        movies = load_raw(spark, root, "movies")
        movies.repartition(6).write.parquet(landing)
        singles = stg_theme_singles(load_raw(spark, root, "themes"), load(spark, root, "theme_groups"))
        q = sfeed.start_year_theme_counts(spark, landing, singles, state, ck, max_files=1, available_now=False)
        _stop_after_first_batch(q)
        sfeed.start_year_theme_counts(spark, landing, singles, state, ck, max_files=1).awaitTermination()
        expected = movies_by_year_theme(stg_movies(movies), singles)
        assert_same_rows(sfeed.current_year_theme_counts(spark, state), expected.collect(), "stream counts")
