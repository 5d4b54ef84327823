"""Table specifications of the film catalogue.

Each table has a lake schema (what the CSV-to-Parquet step writes) and a RAW schema (the
warehouse load widens int to bigint and float to double; everything else is unchanged).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """One catalogue table: its name, CSV member name and lake schema."""

    name: str
    lake_schema: T.StructType

    @property
    def csv_member(self) -> str:
        return f"{self.name}.csv"

    @property
    def catalog_name(self) -> str:
        return f"{self.name}_parquet"

    @property
    def raw_schema(self) -> T.StructType:
        return widen_schema(self.lake_schema)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, F, D = T.StringType(), T.LongType(), T.IntegerType(), T.FloatType(), T.DateType()

# Lake schemas of the nine catalogue tables, in the column order of their CSV headers.
ACTORS = TableSpec("actors", _schema(("id", L), ("name", S)))
COUNTRIES = TableSpec("countries", _schema(("id", L), ("country", S)))
CREW = TableSpec("crew", _schema(("id", L), ("role", S), ("name", S)))
GENRES = TableSpec("genres", _schema(("id", L), ("genre", S)))
LANGUAGES = TableSpec("languages", _schema(("id", L), ("type", S), ("language", S)))
MOVIES = TableSpec(
    "movies",
    _schema(("id", L), ("name", S), ("date", I), ("tagline", S), ("description", S),
            ("minute", L), ("rating", F)),
)
RELEASES = TableSpec(
    "releases", _schema(("id", L), ("country", S), ("date", D), ("type", S), ("rating", S))
)
STUDIOS = TableSpec("studios", _schema(("id", L), ("studio", S)))
THEMES = TableSpec("themes", _schema(("id", L), ("theme", S)))

CATALOGUE: tuple[TableSpec, ...] = (
    ACTORS, COUNTRIES, CREW, GENRES, LANGUAGES, MOVIES, RELEASES, STUDIOS, THEMES,
)
SPECS = {spec.name: spec for spec in CATALOGUE}

# The eight tables that attach facts to a film by id.
FACT_TABLES = ("themes", "genres", "actors", "crew", "releases", "countries", "languages", "studios")

THEME_GROUPS_SCHEMA = _schema(("theme", S), ("theme_group", S))

# Later raw text export of films: the seven movies fields as text plus their origin.
MOVIE_FEED_SCHEMA = _schema(
    ("id", S), ("name", S), ("date", S), ("tagline", S), ("description", S), ("minute", S),
    ("rating", S), ("source_file", S), ("line_no", L),
)


def widen_type(dtype: T.DataType) -> T.DataType:
    """Warehouse widening: int becomes bigint, float becomes double."""
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return T.LongType()
    if isinstance(dtype, T.FloatType):
        return T.DoubleType()
    return dtype


def widen_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, widen_type(f.dataType), True) for f in schema])


RAW_MOVIES_SCHEMA = MOVIES.raw_schema
