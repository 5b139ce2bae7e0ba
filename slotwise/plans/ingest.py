"""Loading captures into the snapshot history: files, pages and the fallback sink.

Loads are idempotent: a capture's run id is derived from the capture itself
(``md5`` of the file path or page id), and a load appends only rows of runs the
history does not hold yet, so re-running a load (or a restarted stream)
never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.functions import times as TM
from slotwise.operators import extract as X
from slotwise.operators import normalize as N
from slotwise.operators.quality import lacking_fields
from slotwise.operators.ranking import exclusive_running_sum
from slotwise.plans.tables import Tables
from slotwise.profiles import CARD, GRID, LIST, MODAL, MODAL_CAPTURE_CAP
from slotwise.session import materialize, new_work_folder
from slotwise.sources import files as S
from slotwise.sources import pages as P
from slotwise.sources.sinks import HistoryStore, purge_runs as purge, captured_items, read_capture_files, write_with_fallback
from slotwise.sources.tables import SCRAPE_RUNS, SNAPSHOTS, TableStore, append_table

# Run ids of demonstration captures, removed by the default purge.
DEFAULT_PURGE_PATTERN = "demo%"

ITEM_JSON = {"ignoreNullFields": "false"}


# ---------------------------------------------------------------- files ----

def numbered(lists: DataFrame, key: str, first_id: int) -> DataFrame:
    """One row per element of ``items`` with an ``id``, dense from ``first_id``
    in ``key`` order, and its position ``item_no`` in the list.  ``lists`` is read
    twice and should be stored."""
    sizes = lists.select(key, F.size("items").alias("_n"))
    offsets = exclusive_running_sum(sizes, [F.col(key)], "_n", "_offset").select(key, "_offset")
    df = lists.select("*", F.posexplode("items").alias("item_no", "item")).drop("items").join(offsets, key)
    return df.withColumn("id", F.lit(first_id) + F.col("_offset") + F.col("item_no")).drop("_offset")


def file_items(files: DataFrame, profiles: DataFrame, first_id: int = 1) -> tuple[DataFrame, DataFrame]:
    """``(runs, items)`` for a table of capture files ``(path, modified_at, body)``.

    Only ``.json`` names count; every such file gets a run (``git_sha``
    ``migration``), each of its items one row.
    """
    json_files = files.where(S.is_json_name(F.col("path")))
    lineage = S.file_lineage(json_files, profiles)
    runs = lineage.select(
        F.md5("path").alias("run_id"), "source", F.col("captured_at").alias("started_at"), F.lit("migration").alias("git_sha")
    )
    items = numbered(materialize(S.item_lists(json_files)), "path", first_id).join(lineage.select("path", "source", "captured_at"), "path")
    return runs, items.select(
        "id", "path", "item_no", F.md5("path").alias("run_id"), "source", F.col("captured_at").alias("scraped_at"), F.col("item.item").alias("raw")
    )


def snapshot_rows(items: DataFrame, profiles: DataFrame) -> DataFrame:
    """Captured items with their normalised snapshot columns."""
    return N.normalize_to_rows(items, profiles).drop("profile", "_m", "_details")


def next_id(store: HistoryStore) -> int:
    return (store.snapshots().agg(F.max("id")).first()[0] or 0) + 1


def load_files(store: HistoryStore, files: DataFrame, profiles: DataFrame) -> None:
    """Register runs and append rows of files not loaded before; new rows get
    ids above every id already in the history."""
    store.ensure()
    runs, items = file_items(files, profiles, next_id(store))
    store.append(runs, snapshot_rows(items, profiles))


def ingest_capture_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's capture files into a fresh history and return its rows."""
    t = Tables(spark, folder)
    store = HistoryStore(spark, new_work_folder(spark, "capture-files"))
    load_files(store, t.files, t.profiles)
    return store.snapshots()


def unwrap_items(spark: SparkSession, folder: str) -> DataFrame:
    return S.unwrap_items(Tables(spark, folder).files)


def file_lineage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.file_lineage(t.files, t.profiles)


def flatten_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return S.flatten_calendar(Tables(spark, folder).files)


def register_runs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.register_runs(t.files, t.profiles)


# ---------------------------------------------------------------- pages ----

ALL_PAGE_CLASSES = sorted(set(X.LIST_CLASSES + X.MODAL_CLASSES + X.CARD_CLASSES + X.GRID_CLASSES + ["is-bookable"]))


def _pages_of(pages: DataFrame, profiles: DataFrame, profile: str) -> DataFrame:
    chosen = F.broadcast(profiles.where(F.col("profile") == profile).select("source"))
    return pages.join(chosen, "source", "left_semi")


def list_items(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    p = _pages_of(pages, profiles, LIST)
    return X.extract_list_items(P.select_elements(p, X.LIST_CLASSES))


def modal_items(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    p = _pages_of(pages, profiles, MODAL)
    return X.extract_modal_items(P.select_elements(p, X.MODAL_CLASSES), p)


def card_items(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    p = _pages_of(pages, profiles, CARD)
    return X.extract_card_items(P.select_elements(p, X.CARD_CLASSES + ["is-bookable"]))


def grid_items(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    p = _pages_of(pages, profiles, GRID)
    return X.extract_grid_items(P.with_elements(p, X.GRID_CLASSES, X.GRID_TAGS))


def _as_items(df: DataFrame, fields: list[str], order: list[Column]) -> DataFrame:
    item_no = F.row_number().over(Window.partitionBy("page_id").orderBy(*order)) - 1
    return df.select("page_id", item_no.alias("item_no"), F.to_json(F.struct(*fields), ITEM_JSON).alias("raw"))


def parsed_pages(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every page parsed once by its layout's classes (spans on grid pages), with
    its ``profile`` and ``elements``; checkpointed, since each layout reads it."""
    layout = F.broadcast(profiles.select("source", "profile"))
    parsed = P.with_elements(pages.join(layout, "source", "inner"), ALL_PAGE_CLASSES, X.GRID_TAGS, tag_layouts=[GRID])
    return materialize(parsed.select("page_id", "scraped_at", "profile", "elements"))


def page_items(pages: DataFrame, profiles: DataFrame, modal_cap: int = MODAL_CAPTURE_CAP) -> DataFrame:
    """``(page_id, item_no, raw)`` for every page by its source's layout;
    modal captures keep their first ``modal_cap`` items."""
    parsed = parsed_pages(pages, profiles)

    def of(layout: str) -> DataFrame:
        return parsed.where(F.col("profile") == layout).select("page_id", F.inline("elements"))

    by_pos = [F.col("pos")]
    parts = [
        _as_items(X.extract_list_items(of(LIST)), ["date", "time", "class_name", "location", "availability", "booking_status"], by_pos),
        _as_items(X.extract_modal_items(of(MODAL), parsed), ["date", "time", "capacity", "instructor", "description", "scraped_at"], by_pos)
        .where(F.col("item_no") < modal_cap),
        _as_items(X.extract_card_items(of(CARD)), ["name", "date", "hour", "address", "instructor", "availability"], by_pos),
        _as_items(X.extract_grid_items(parsed.where(F.col("profile") == GRID)), ["status", "details", "week_day", "date"], [F.col("week"), F.col("day"), F.col("pos")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_pages(store: HistoryStore, pages: DataFrame, items: DataFrame, profiles: DataFrame) -> None:
    """Register one run per page and append its ``(page_id, item_no, raw)`` items;
    pages loaded before are skipped, new rows get ids above all others."""
    store.ensure()
    run_id = F.md5(F.col("page_id").cast("string"))
    runs = pages.select(run_id.alias("run_id"), "source", F.col("scraped_at").alias("started_at"), F.lit(None).cast("string").alias("git_sha"))
    lists = items.groupBy("page_id").agg(F.array_sort(F.collect_list(F.struct("item_no", "raw"))).alias("items"))
    rows = numbered(materialize(lists), "page_id", next_id(store)).join(pages.select("page_id", "source", "scraped_at"), "page_id")
    rows = rows.select("id", run_id.alias("run_id"), "source", "scraped_at", F.col("item.raw").alias("raw"))
    store.append(runs, snapshot_rows(rows, profiles))


def loaded_page_items(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Items of pages as ``lacking_fields`` takes them."""
    return items.join(pages.select("page_id", "source"), "page_id").select(
        F.lit("page").alias("kind"), F.col("page_id").cast("string").alias("load"), "source", "item_no", "raw")


def load_reported_pages(store: HistoryStore, pages: DataFrame, profiles: DataFrame, report: str) -> None:
    """Load pages, and append to the table at ``report`` which required fields
    the items of each page lack; pages loaded before are in it already."""
    store.ensure()
    loaded = store.runs().select("run_id")
    new = pages.join(loaded, F.md5(F.col("page_id").cast("string")) == F.col("run_id"), "left_anti")
    items = materialize(page_items(new, profiles))
    load_pages(store, pages, items, profiles)
    append_table(lacking_fields(loaded_page_items(pages, items), profiles), report)


def ingest_captured_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's pages into a fresh history and return its rows; the
    report on missing required fields is kept beside them."""
    t = Tables(spark, folder)
    root = new_work_folder(spark, "captured-pages")
    store = HistoryStore(spark, root)
    load_reported_pages(store, t.pages, t.profiles, f"{root}/field_report")
    return store.snapshots()


def select_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Elements of every page carrying any layout's classes, plus spans."""
    return P.select_elements(Tables(spark, folder).pages, ALL_PAGE_CLASSES, X.GRID_TAGS)


def extract_list_items(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return list_items(t.pages, t.profiles)


def extract_modal_items(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return modal_items(t.pages, t.profiles)


def extract_card_items(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return card_items(t.pages, t.profiles)


def studio_items(t: Tables) -> DataFrame:
    """Items of the second list layout, those that lack an element included."""
    return X.studio_items(P.select_elements(_pages_of(t.studio_pages, t.profiles, LIST), X.STUDIO_CLASSES, X.STUDIO_TAGS))


def extract_studio_items(spark: SparkSession, folder: str) -> DataFrame:
    """Complete items of the second list layout (book button in a book column)."""
    return X.complete_items(studio_items(Tables(spark, folder)))


def ingest_studio_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Load pages of the second list layout; returns the history's rows.  How many
    items each page lost for want of an element is kept beside them."""
    t = Tables(spark, folder)
    root = new_work_folder(spark, "studio-pages")
    store = HistoryStore(spark, root)
    found = materialize(studio_items(t))
    whole = X.complete_items(found)
    append_table(found.groupBy("page_id").count().withColumnRenamed("count", "items").join(
        whole.groupBy("page_id").count().withColumnRenamed("count", "complete"), "page_id", "left").na.fill(0), f"{root}/item_report")
    pages = _pages_of(t.studio_pages, t.profiles, LIST)
    dated = whole.join(pages.select("page_id", "scraped_at"), "page_id")
    date, _ = TM.header_date_text(F.col("date"), F.col("scraped_at"), F.year("scraped_at"))
    items = _as_items(dated.withColumn("date", date), ["type", "time", "location", "status", "date"], [F.col("pos")])
    load_pages(store, pages, items, t.profiles)
    return store.snapshots()


def extract_grid_items(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return grid_items(t.pages, t.profiles)


# ------------------------------------------------------------ fallback ----

def store_capture(spark: SparkSession, rows: DataFrame, primary: str | None, fallback_folder: str) -> DataFrame:
    """Store captured ``(source, scraped_at, raw)`` rows and read them back
    from wherever they went, with ``destination``."""
    items = rows.select("source", "scraped_at", "raw")
    destination = write_with_fallback(items, primary, fallback_folder)
    if destination == "table":
        back = spark.read.parquet(primary).select("source", "scraped_at", "raw")
    else:
        back = captured_items(read_capture_files(spark, fallback_folder))
    return back.withColumn("destination", F.lit(destination))


def store_capture_with_fallback(spark: SparkSession, folder: str, primary: str | None = None) -> DataFrame:
    """Store the folder's captured items (no primary table by default, so
    they go to the JSON fallback) and return what was read back."""
    t = Tables(spark, folder)
    work = new_work_folder(spark, "capture-store")
    return store_capture(spark, t.snapshots, primary, f"{work}/fallback")


# --------------------------------------------------------------- purge -----

def purge_runs(spark: SparkSession, folder: str, pattern: str = DEFAULT_PURGE_PATTERN) -> DataFrame:
    """Remove runs matching ``pattern`` and their snapshots; report counts."""
    t = Tables(spark, folder)
    store = TableStore(spark, new_work_folder(spark, "purge"))
    store.seed(SCRAPE_RUNS, t.path(SCRAPE_RUNS))
    store.seed(SNAPSHOTS, t.path(SNAPSHOTS))
    counts = purge(store, SCRAPE_RUNS, SNAPSHOTS, pattern)
    rows = [(name, int(c["deleted"]), int(c["kept"])) for name, c in counts.items()]
    return spark.createDataFrame(rows, "table_name string, rows_deleted long, rows_kept long")
