"""Properties that must hold for any input: rules never raise, rows are kept, keys are 1..N."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.operators.keys import with_sequence_key
from reelhouse.plans import gold, silver
from reelhouse.plans.layers import Layers
from reelhouse.sources.schemas import MOVIE_METADATA_COLUMNS

# made-up cell text: arbitrary Unicode plus fragments that look like numbers, dates and lists
CELL = st.one_of(
    st.none(),
    st.text(max_size=40),
    st.sampled_from([" 81.0 ", "1e999", "NaN", "-0", "tt0000001", "1999-2-29", "[{'id': 1}]", "[]",
                     "{'id': 1", " ", "\t7", "", "None", "True"]),
)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(*[CELL] * len(MOVIE_METADATA_COLUMNS)), min_size=1, max_size=40))
def test_silver_movies_never_raise_and_keep_every_row(spark, rows):
    bronze = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in MOVIE_METADATA_COLUMNS))
    out = silver.silver_movies(bronze, 3).collect()
    assert sorted(r.movie_id for r in out) == list(range(1, len(rows) + 1))
    gold.company_extracted(silver.silver_movies(bronze, 2)).collect()


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.integers(0, 2)), min_size=1, max_size=200),
       st.integers(1, 9))
def test_keys_are_one_to_n_in_order(spark, rows, partitions):
    df = spark.createDataFrame(rows, "a int, b int").repartition(partitions)
    keyed = sorted((r.k, r.a, r.b) for r in with_sequence_key(df, "k", ["a", "b"], partitions).collect())
    assert [k for k, _, _ in keyed] == list(range(1, len(rows) + 1))
    order = [(a is not None, a if a is not None else 0, b) for _, a, b in keyed]
    assert order == sorted(order)


def test_summaries_count_every_rating_and_bridges_point_into_dimensions(spark, sf001):
    layers = Layers(spark, sf001)
    n = layers.raw("ratings").count()
    times = layers.rating_times
    assert gold.dim_user(times).agg(F.sum("ratings")).first()[0] == n
    assert gold.fact_movie(times).agg(F.sum("total_rating")).first()[0] == n
    for rows, fact, dim, cols in (
            (layers.genres, gold.fact_genre, gold.dim_genre, ["genre_id"]),
            (layers.companies, gold.fact_prod_company, gold.dim_prod_company, ["company_id"]),
            (layers.countries, gold.fact_country, gold.dim_country, ["iso_3166_1"])):
        bridge = fact(rows).select(*cols).where(F.col(cols[0]).isNotNull())
        assert bridge.join(dim(rows), cols, "left_anti").count() == 0
