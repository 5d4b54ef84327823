"""The catalogue refresh: archive to lake (ingest), lake to RAW (publish), RAW to the staged
models and marts (build), and the audits that go with them.

Every stage replaces tables by new versions (see ``sources.versions``), so re-running a stage after a
stop never duplicates rows. The full refresh logs under ``<root>/_stages`` when a stage begins and what it
wrote when it ends. Started again, it re-attaches the finished stages' tables and resumes at the first
stage that is not finished for these inputs. A reload does the same over an earlier refresh, reports what
changed, and deletes the files it no longer needs.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelgrid.operators.quality import ERROR
from reelgrid.operators.relational import row_differences
from reelgrid.plans.checks import DECLARED_CHECKS, UPSTREAM, quality_report
from reelgrid.plans.marts import movies_by_year, movies_by_year_theme
from reelgrid.plans.staging import (
    STG_MOVIES_TEMPLATE,
    STG_THEME_SINGLES_TEMPLATE,
    STG_THEMES_TEMPLATE,
)
from reelgrid.schemas import CATALOGUE, FACT_TABLES, SPECS, THEME_GROUPS_SCHEMA, TableSpec
from reelgrid.session import discard, remember, run_folder, shared_root
from reelgrid.sources.archive import extract_members
from reelgrid.sources.csv import read_csv, strict_cast
from reelgrid.sources.lake import (
    find_tables,
    lake_location,
    lake_path,
    register_parquet,
    table_layout,
    write_lake_table,
)
from reelgrid.sources.tables import load, widen
from reelgrid.sources.versions import current_version, unused_versions
from reelgrid.sources.warehouse import LAKE, MAIN, RAW, STAGED, Warehouse, copy_by_name

LAYER_REPORT_SCHEMA = "layer string, table_name string, row_count bigint"
# Size of the pieces of a CSV member that single tasks parse. Each task writes one lake file, which one task reads later,
# so large pieces would leave cores idle in every stage of a refresh.
PART_BYTES = 32 << 20
# Tables that are published at the same time: one table alone has too few files to keep a cluster busy.
SIDE_BY_SIDE = 4


# --- ingest: archive -> lake ---------------------------------------------------------------

def convert_member(spark: SparkSession, csv_path: str, spec: TableSpec, lake_root: str) -> int:
    """Read one CSV member strictly, cast it to the lake schema and write the lake table."""
    typed = strict_cast(read_csv(spark, csv_path, spec.lake_schema), spec.lake_schema, spec.csv_member)
    return write_lake_table(typed, lake_root, spec.name)


def ingest_tables(
    spark: SparkSession, archive: str, lake_root: str, specs: Sequence[TableSpec] = CATALOGUE,
    extract_root: str | None = None,
) -> DataFrame:
    """Convert the named CSV members of ``archive`` into typed lake tables.

    Only the members the specs name are extracted; a missing one fails the run. A CSV file
    with quoted line breaks is read by one task, so members are extracted in parts of
    ``PART_BYTES`` that parse in parallel, and small tables convert side by side. The extracted files are
    deleted at the end, also when the run fails. Returns ``(table_name, row_count)``.
    """
    extract_root = (extract_root or f"{lake_root.rstrip('/')}/_extract").rstrip("/")
    folder = remember(f"{extract_root}/run-{uuid.uuid4().hex}")
    try:
        extracted = extract_members(spark, [archive], [s.csv_member for s in specs], folder, part_bytes=PART_BYTES).collect()
        parts = {r.member: r.path for r in extracted}
        with ThreadPoolExecutor(max_workers=len(specs)) as pool:
            counts = list(pool.map(lambda s: convert_member(spark, parts[s.csv_member], s, lake_root), specs))
    finally:
        discard(spark, folder)
    return spark.createDataFrame(
        [(s.name, n) for s, n in zip(specs, counts)], "table_name string, row_count bigint"
    )


# --- publish: lake -> RAW ------------------------------------------------------------------

def publish_tables(
    spark: SparkSession, wh: Warehouse, lake_tables: dict[str, str]
) -> DataFrame:
    """Register each lake table as ``lake.<table>_parquet`` and replace ``raw.<table>`` with
    it, widened (int to bigint, float to double). A failed load keeps the old RAW table. Tables load side by side.

    Returns one row per RAW column: ``table_name, column_name, data_type, position,
    row_count``.
    """

    def publish(table: str) -> list[tuple]:
        lake = register_parquet(spark, wh.database(LAKE), f"{table}_parquet", lake_tables[table])
        n = wh.replace_table(widen(lake), RAW, table)
        fields = enumerate(wh.table(RAW, table).schema.fields, start=1)
        return [(table, field.name.lower(), field.dataType.simpleString(), pos, n) for pos, field in fields]

    with ThreadPoolExecutor(max_workers=SIDE_BY_SIDE) as pool:
        rows = [row for found in pool.map(publish, lake_tables) for row in found]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, position int, row_count bigint"
    )


def catalogue_paths(root: str, names: Sequence[str] = tuple(s.name for s in CATALOGUE)) -> dict[str, str]:
    """``{table: <root>/<table>.parquet}`` for stored catalogue tables."""
    return {n: f"{root.rstrip('/')}/{n}.parquet" for n in names}


def publish_tables_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, run_folder(spark, "publish_tables"))
    return publish_tables(spark, wh, catalogue_paths(root))


def take_over_lake(spark: SparkSession, wh: Warehouse, lake_root: str) -> DataFrame:
    """Load all nine RAW tables from an existing lake, whatever layout each table has.

    Tables are read with the catalogue's column types, so values that stand only in the names of
    partition folders are not guessed at. Whatever is not a catalogue table is ignored; a missing
    one fails the run before any RAW table is replaced. Returns ``(table_name, layout, row_count)``.
    """
    paths = {t: p for t, p in find_tables(spark, lake_root) if t in SPECS}
    layouts = {t: table_layout(spark, p) for t, p in paths.items()}
    if missing := sorted(t for t in SPECS if not layouts.get(t)):
        raise ValueError(f"no Parquet table in the lake for: {', '.join(missing)}")
    rows = []
    for table, spec in SPECS.items():
        register_parquet(spark, wh.database(LAKE), spec.catalog_name, paths[table])
        stored = spark.read.schema(spec.lake_schema).parquet(paths[table]).select(*spec.lake_schema.names)
        rows.append((table, layouts[table], wh.replace_table(widen(stored), RAW, table)))
    return spark.createDataFrame(rows, "table_name string, layout string, row_count bigint")


def lake_raw_reconciliation(spark: SparkSession, wh: Warehouse, lake_tables: dict[str, str]) -> DataFrame:
    """Per table: lake rows, RAW rows, and rows missing from or extra in RAW as multisets."""
    frames = []
    for table, path in lake_tables.items():
        lake = widen(spark.read.parquet(path))
        found = row_differences(lake, wh.table(RAW, table).select(*lake.columns))
        frames.append(found.toDF("lake_rows", "raw_rows", "missing_in_raw", "extra_in_raw").select(F.lit(table).alias("table_name"), "*"))
    return _stacked(frames)


def _stacked(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def lake_raw_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, run_folder(spark, "lake_raw_reconciliation"))
    paths = catalogue_paths(root)
    publish_tables(spark, wh, paths)
    return lake_raw_reconciliation(spark, wh, paths)


def copy_by_name_load(spark: SparkSession, wh: Warehouse, path: str, table: str = "movies") -> DataFrame:
    """Bulk-load Parquet files into ``raw.<table>``, matching columns by name ignoring case
    (missing columns NULL, extra columns dropped), replacing the table's contents."""
    spec = next(s for s in CATALOGUE if s.name == table)
    wh.replace_table(copy_by_name(spark.read.parquet(path), spec.raw_schema), RAW, table)
    return wh.table(RAW, table)


# --- seed and build: RAW -> STAGED and MAIN ------------------------------------------------

def read_seed(spark: SparkSession, path: str) -> DataFrame:
    """The theme lookup seed: a CSV with a header in any case, loaded with lower-case names
    and values exactly as written."""
    df = (
        spark.read.option("header", "true").option("quote", '"').option("escape", '"')
        .option("multiLine", "true").option("mode", "FAILFAST").csv(path)
    )
    df = df.toDF(*[c.lower() for c in df.columns])
    return df.select([F.coalesce(F.col(f.name), F.lit("")).alias(f.name) for f in THEME_GROUPS_SCHEMA])


def seed_load(spark: SparkSession, wh: Warehouse, path: str) -> DataFrame:
    wh.replace_table(read_seed(spark, path), STAGED, "theme_groups")
    return wh.table(STAGED, "theme_groups")


def _report_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def staged_models(movies: str, themes: str, theme_groups: str) -> dict[str, str]:
    """SQL of the three staged models over the named relations."""
    return {
        "stg_movies": STG_MOVIES_TEMPLATE.format(movies=movies),
        "stg_themes": STG_THEMES_TEMPLATE.format(themes=themes),
        "stg_theme_singles": STG_THEME_SINGLES_TEMPLATE.format(themes=themes, theme_groups=theme_groups),
    }


def create_staged_views(wh: Warehouse) -> None:
    """Publish the three staged models as views over the RAW tables and the lookup."""
    models = staged_models(wh.name(RAW, "movies"), wh.name(RAW, "themes"), wh.name(STAGED, "theme_groups"))
    for view, sql in models.items():
        wh.create_view(STAGED, view, sql)


def build_marts(spark: SparkSession, wh: Warehouse, theme_groups: DataFrame) -> DataFrame:
    """Load the lookup seed into STAGED, publish the three staged models as views, rebuild
    both marts in MAIN and run the seventeen declared checks.

    Checks run after the relations they test. A mart is not built when an error-level
    check fails on a relation it reads; warn-level failures and failures on tables no model
    reads never block. The graded report is written as ``main.quality_report``.
    Returns ``(layer, table_name, row_count)`` for every relation written.
    """
    out: list[tuple] = []
    out.append((STAGED, "theme_groups", wh.replace_table(theme_groups, STAGED, "theme_groups")))
    raw = {s.name: wh.table(RAW, s.name) for s in CATALOGUE}
    create_staged_views(wh)
    # Counts, checks and marts all read the views' rows, so each view is computed once, side by side, and what they
    # read of it is kept for this run.
    read = {"stg_movies": ("id", "date", "minute"), "stg_themes": ("id", "theme"), "stg_theme_singles": ("id", "theme")}
    kept = remember(run_folder(spark, "staged"))

    def keep(view: str) -> DataFrame:
        wh.table(STAGED, view).select(*read[view]).write.parquet(f"{kept}/{view}")
        return spark.read.parquet(f"{kept}/{view}")

    with ThreadPoolExecutor(max_workers=len(read)) as pool:
        models = dict(zip(read, pool.map(keep, read)))
    out += [(STAGED, view, model.count()) for view, model in models.items()]

    relations = {**raw, **models}
    early = [c for c in DECLARED_CHECKS if c.table_name in relations]
    graded = _report_rows(quality_report(relations, early))
    failed = {r[0] for r in graded if r[5] == ERROR}

    marts = {
        "movies_by_year": lambda: movies_by_year(models["stg_movies"]),
        "movies_by_year_theme": lambda: movies_by_year_theme(models["stg_movies"], models["stg_theme_singles"]),
    }
    for mart, build in marts.items():
        if failed.intersection(UPSTREAM[mart]):
            continue
        out.append((MAIN, mart, wh.replace_table(build(), MAIN, mart)))
        late = [c for c in DECLARED_CHECKS if c.table_name == mart]
        if late:
            graded += _report_rows(quality_report({mart: wh.table(MAIN, mart)}, late))

    report = spark.createDataFrame(
        graded, "table_name string, check_name string, column_names string, severity string, "
                "failures bigint, status string",
    )
    wh.replace_table(report, MAIN, "quality_report")
    discard(spark, kept)
    return spark.createDataFrame(out, LAYER_REPORT_SCHEMA)


def build_marts_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, run_folder(spark, "build_marts"))
    publish_tables(spark, wh, catalogue_paths(root))
    return build_marts(spark, wh, load(spark, root, "theme_groups"))


# --- the whole refresh --------------------------------------------------------------------

def _input_mark(spark: SparkSession, archive: str, theme_groups: DataFrame) -> str:
    """Tells inputs apart: the archive's path, size and modification time, and the lookup's rows."""
    files = spark.read.format("binaryFile").load(archive).select("path", "length", "modificationTime").collect()
    groups = theme_groups.agg(F.count("*"), F.sum(F.xxhash64(*theme_groups.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr((sorted(map(tuple, files)), tuple(groups))).encode()).hexdigest()


STAGES = ("ingest", "publish", "build")
_LOG = "at bigint, run string, stage string, input string, layer string, table_name string, row_count bigint, location string"


class StageLog:
    """What the stages under ``root`` did: an entry when one begins, and one per relation when it ends.

    Entries are only added, each time by one committed write. The last beginning of a stage counts, so a stage
    that was begun for other inputs and then stopped is not taken for finished.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root}/_stages"

    def _entries(self) -> list:
        try:
            return self.spark.read.schema(_LOG).parquet(self.path).orderBy("at").collect()
        except AnalysisException:
            return []

    def _add(self, run: str, stage: str, mark: str, rows: Sequence[tuple]) -> None:
        entries = [(time.time_ns(), run, stage, mark, *row) for row in rows]
        self.spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(self.path)

    def begin(self, stage: str, mark: str) -> str:
        run = uuid.uuid4().hex
        self._add(run, stage, mark, [(None, None, None, None)])
        return run

    def end(self, run: str, stage: str, mark: str, rows: Sequence[tuple]) -> None:
        """``rows``: layer, table name, row count and location (or None) of each relation."""
        self._add(run, stage, mark, rows)

    def finished(self, stage: str) -> tuple[str, list] | None:
        """Inputs and relations of the stage, if it ended after it last began."""
        own = [e for e in self._entries() if e.stage == stage]
        begun = [e for e in own if e.layer is None]
        rows = [e for e in own if begun and e.run == begun[-1].run and e.layer is not None]
        return (rows[0].input, rows) if rows else None

    def others_since(self, run: str) -> bool:
        """Whether a stage was begun for other inputs after ``run``."""
        entries = self._entries()
        own = next(e for e in entries if e.run == run)
        return any(e.at > own.at and e.input != own.input for e in entries)


def catalog_refresh(
    spark: SparkSession, archive: str, root: str, theme_groups: DataFrame, until: str = "build"
) -> DataFrame:
    """Archive to marts in one call: ingest, publish and build, in that order.

    Calling again with the same inputs after a stop (at any point) skips the stages that finished, re-attaches
    their tables and redoes the others; because every write replaces rather than appends, the final
    relations and the returned ``(layer, table_name, row_count)`` rows are those of an
    uninterrupted run. A changed archive or lookup is refreshed from the start. ``until`` stops after the named stage.
    """
    shared_root(spark)
    root = root.rstrip("/")
    wh, log, lake = Warehouse(spark, f"{root}/warehouse"), StageLog(spark, root), f"{root}/lake"
    mark, redo, report = _input_mark(spark, archive, theme_groups), False, []
    for stage in STAGES:
        done = None if redo else log.finished(stage)
        redo = done is None or done[0] != mark  # what follows a stage that runs has to run too
        if redo:
            run = log.begin(stage, mark)
            if stage == "ingest":
                rows = ingest_tables(spark, archive, lake).select(F.lit(LAKE), "table_name", "row_count")
            elif stage == "publish":
                pub = publish_tables(spark, wh, {s.name: lake_location(spark, lake, s.name) for s in CATALOGUE})
                rows = pub.select(F.lit(RAW), "table_name", "row_count").distinct()
            else:
                rows = build_marts(spark, wh, theme_groups)
            written = [(*row, None) for row in _report_rows(rows)]
            log.end(run, stage, mark, written)
            report += [row[:3] for row in written]
        else:
            _reattach(wh, stage, lake)
            report += [(e.layer, e.table_name, e.row_count) for e in done[1]]
        if stage == until:
            break
    return spark.createDataFrame(report, LAYER_REPORT_SCHEMA)


def _reattach(wh: Warehouse, stage: str, lake: str) -> None:
    if stage == "publish":
        for s in CATALOGUE:
            register_parquet(wh.spark, wh.database(LAKE), f"{s.name}_parquet", lake_location(wh.spark, lake, s.name))
            wh.attach(RAW, s.name)
    elif stage == "build":
        for table in ("theme_groups",):
            wh.attach(STAGED, table)
        create_staged_views(wh)
        for table in ("movies_by_year", "movies_by_year_theme", "quality_report"):
            wh.attach(MAIN, table)


# --- a reload over an earlier refresh -------------------------------------------------------

STORED_RELATIONS = (
    *[(layer, s.name) for layer in (LAKE, RAW) for s in CATALOGUE],
    (STAGED, "theme_groups"), (MAIN, "movies_by_year"), (MAIN, "movies_by_year_theme"), (MAIN, "quality_report"),
)


def _table_folder(root: str, layer: str, table: str) -> str:
    return lake_path(f"{root}/lake", table) if layer == LAKE else f"{root}/warehouse/{layer}/{table}"


def _relations_at(spark: SparkSession, places: dict[tuple[str, str], str]) -> dict[tuple[str, str], DataFrame]:
    """Stored relations read from the given version folders, and the staged models over them."""
    found = {key: spark.read.parquet(place) for key, place in places.items()}
    named = {t: f"parquet.`{places[key]}`" for t, key in {
        "movies": (RAW, "movies"), "themes": (RAW, "themes"), "theme_groups": (STAGED, "theme_groups")}.items()}
    return found | {(STAGED, view): spark.sql(sql) for view, sql in staged_models(**named).items()}


def _current_places(spark: SparkSession, root: str) -> dict[tuple[str, str], str]:
    with ThreadPoolExecutor(max_workers=8) as pool:
        places = pool.map(lambda key: current_version(spark, _table_folder(root, *key)), STORED_RELATIONS)
        return {key: place for key, place in zip(STORED_RELATIONS, places) if place}


def catalog_reload(spark: SparkSession, archive: str, root: str, theme_groups: DataFrame) -> DataFrame:
    """Refresh the whole catalogue from a newer archive over an earlier refresh and report what changed.

    Returns a row per relation that the refresh reports: ``layer, table_name, rows_before, rows_after,
    rows_removed, rows_added``, compared as multisets of whole rows. A mart that a failed check blocks has no row.

    The versions that the earlier refresh left are noted before anything is written, so a stopped reload that is
    started again, also in a new session, compares with the same ones. Reloading the same archive once more
    changes nothing and returns the same report. Afterwards the replaced versions are deleted, if this process wrote them;
    unused_files() lists those of earlier processes.
    """
    root = root.rstrip("/")
    log, mark, reports = StageLog(spark, root), _input_mark(spark, archive, theme_groups), f"{root}/_reloads"
    noted = log.finished("reload")
    if noted is None or noted[0] != mark or log.others_since(noted[1][0].run):
        finished = [log.finished(s) for s in STAGES]
        if None in finished or len({inputs for inputs, _ in finished}) > 1:
            raise ValueError(f"{root} has no finished refresh to reload")
        run = log.begin("reload", mark)
        log.end(run, "reload", mark, [(*key, None, place) for key, place in _current_places(spark, root).items()])
        noted = log.finished("reload")
    run, before = noted[1][0].run, {(e.layer, e.table_name): e.location for e in noted[1]}
    relations = catalog_refresh(spark, archive, root, theme_groups).select("layer", "table_name").collect()
    if (report := _reload_report(spark, reports, run)) is None:
        after = _current_places(spark, root)
        old, new = _relations_at(spark, before), _relations_at(spark, after)
        changes = []
        for layer, table in relations:
            now = new[layer, table]
            found = row_differences(old.get((layer, table), now.limit(0)), now)
            changes.append(found.select(F.lit(run).alias("run"), F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "*"))
        _stacked(changes).coalesce(1).write.mode("append").parquet(reports)
        for path in unused_files(spark, root):
            discard(spark, path)
        report = _reload_report(spark, reports, run)
    return report


def _reload_report(spark: SparkSession, path: str, run: str) -> DataFrame | None:
    try:
        report = spark.read.parquet(path).where(F.col("run") == run).drop("run")
    except AnalysisException:
        return None
    return None if report.isEmpty() else report


def unused_files(spark: SparkSession, root: str) -> list[str]:
    """Table versions under ``root`` that nothing reads, left by stopped or earlier processes. Nothing is deleted."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        found = pool.map(lambda key: unused_versions(spark, _table_folder(root.rstrip("/"), *key)), STORED_RELATIONS)
        return [path for paths in found for path in paths]


# --- staged copies of the fact tables ------------------------------------------------------

def dedup_child_tables(spark: SparkSession, wh: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Write each fact table's distinct rows (NULLs equal, exact values) to STAGED and report
    rows before and after. Both counts are observed during the one write per table."""
    rows = []
    for name, df in tables.items():
        obs = Observation(f"rows_in_{name}")
        rows_out = wh.replace_table(df.observe(obs, F.count(F.lit(1)).alias("n")).distinct(), STAGED, f"{name}_dedup")
        rows.append((name, int(obs.get["n"]), rows_out))
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_out bigint")


def dedup_child_tables_job(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, run_folder(spark, "dedup_child_tables"))
    return dedup_child_tables(spark, wh, {t: load(spark, root, t) for t in FACT_TABLES})
