"""Field-team corrections applied to interview cells and merged into the
stored interview table.

Patches of one interview are gathered into a list sorted by (entered_at,
correction_id) and folded over the interview's cells with a higher-order
aggregate, so each patch sees the cells as the earlier patches left them
(a 'copy' after a 'set' copies the new value).  Everything runs as JVM
expressions in one join of interviews with their patches.  The merge writes
the patched interviews to the stored table as a new version; dropped
interviews leave the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from kulima.plans import _tables as t
from kulima.session import run_dir
from kulima.sources import versions
from kulima.sources.delivery import write_by_case
from kulima.sources.tables import SCHEMAS

# Interview cells the field team may patch, with the operations allowed.
PATCHABLE = ("farm_size_raw", "crop_area", "gender", "hh_size", "livestock_income", "consent")
OPS = ("set", "null", "scale", "copy", "drop")


def patch_lists(corrections: DataFrame, columns=PATCHABLE) -> DataFrame:
    """(submission_id, _patches): each interview's patches in entry order.

    A drop is about the whole interview, whatever column it names."""
    p = corrections.filter((F.col("op") == "drop") | F.col("column_name").isin(*columns) & F.col("op").isin(*OPS))
    item = F.struct("entered_at", "correction_id", "column_name", "op", "value")
    return p.groupBy("submission_id").agg(F.array_sort(F.collect_list(item)).alias("_patches"))


def apply_patches(interviews: DataFrame, corrections: DataFrame, copy_sources, columns=PATCHABLE) -> DataFrame:
    """Interviews with patched `columns` and `_dropped`.

    `copy_sources` are the interview columns a 'copy' may name (copies from
    any other name have no effect)."""
    types = {f.name: f.dataType for f in interviews.schema.fields}
    lists = patch_lists(corrections, columns)
    j = interviews.join(lists, "submission_id", "left")
    start = F.struct(*[F.col(c).alias(c) for c in columns], F.lit(False).alias("_dropped"))

    def step(acc: Column, p: Column) -> Column:
        fields = []
        for c in columns:
            typ = types[c]
            target = (p["column_name"] == c)
            numeric = isinstance(typ, NumericType)
            copied = None
            for src in copy_sources:
                current = acc[src] if src in columns else F.col(src)
                v = current.cast("string").try_cast(typ) if numeric else current.cast(typ)
                copied = F.when(p["value"] == src, v) if copied is None else copied.when(p["value"] == src, v)
            copy_known = p["value"].isin(*copy_sources) if copy_sources else F.lit(False)
            new = (
                F.when(target & (p["op"] == "set"), p["value"].try_cast(typ) if numeric else p["value"].cast(typ))
                .when(target & (p["op"] == "null"), F.lit(None).cast(typ))
            )
            if numeric:
                new = new.when(target & (p["op"] == "scale"), acc[c] * p["value"].try_cast("double"))
            if copied is not None:
                new = new.when(target & (p["op"] == "copy") & copy_known, copied)
            fields.append(new.otherwise(acc[c]).alias(c))
        dropped = acc["_dropped"] | (p["op"] == "drop")
        return F.struct(*fields, dropped.alias("_dropped"))

    # Most interviews have no patch: they keep their cells without running the fold.
    folded = F.when(F.col("_patches").isNull(), start).otherwise(F.aggregate(F.col("_patches"), start, step))
    out = j.withColumn("_state", folded)
    return out.select(
        *[F.col(f"_state.{c}").alias(c) if c in columns else F.col(c) for c in interviews.columns],
        F.col("_state._dropped").alias("_dropped"),
    )


def copy_sources_of(corrections: DataFrame, interview_columns, columns=PATCHABLE) -> list[str]:
    """Column names that copy patches name and the interview table has
    (a distinct list of column names, schema-sized)."""
    names = (
        corrections.filter((F.col("op") == "copy") & F.col("column_name").isin(*columns)
                           & F.col("value").isin(*interview_columns))
        .select("value").distinct().collect()  # at most the interview's column names
    )
    return sorted(r["value"] for r in names)


def merge_corrections(spark: SparkSession, corrections: DataFrame, store: str) -> DataFrame:
    """Apply the patches to the stored interview table at `store`.

    Only the patched interviews are read and written; dropped ones leave the table."""
    stored = versions.read(spark, store)
    sources = copy_sources_of(corrections, stored.columns)
    hit = stored.join(patch_lists(corrections).select("submission_id"), "submission_id", "left_semi")
    patched = apply_patches(hit, corrections, sources).filter(~F.col("_dropped")).drop("_dropped")
    versions.put(patched, store, "submission_id", gone=hit, by="case_id")
    return versions.read(spark, store)


def corrections_merge(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the interviews into a stored table (a new one under the session's
    work folder by default), merge the field-team patches into it and return
    the patched cells as stored."""
    store = store or f"{run_dir(spark, 'interview_store')}/interviews"
    write_by_case(t.interviews(spark, root), store)
    merged = merge_corrections(spark, t.table(spark, root, "corrections"), store)
    return merged.select("submission_id", *PATCHABLE)


HARVEST_PATCHABLE = {"qty_sold": "double", "price": "double", "unit_sold": "string"}


def _harvest_kind(name: str) -> str | None:
    kind = SCHEMAS["harvest_rows"][name].dataType
    return "double" if isinstance(kind, NumericType) else "string" if kind.typeName() == "string" else None


def apply_harvest_patches(rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """Harvest `rows` with patched answers and `n_patches`; rows of dropped interviews go.

    A patch is about all rows with its submission_id and repeat_no; patches apply in entry order."""
    column = F.lower("column_name").alias("column_name")
    item = F.struct("entered_at", "correction_id", column, "op", "value")
    patches = corrections.where((F.col("op") != "drop") & column.isin(*HARVEST_PATCHABLE))
    lists = patches.groupBy("submission_id", "repeat_no").agg(F.array_sort(F.collect_list(item)).alias("_patches"))
    dropped = corrections.where(F.col("op") == "drop").select("submission_id").distinct()
    j = rows.join(dropped, "submission_id", "left_anti").join(lists, ["submission_id", "repeat_no"], "left")

    def step(cells: Column, p: Column) -> Column:
        out = []
        for name, kind in HARVEST_PATCHABLE.items():
            new = F.when(p["op"] == "set", p["value"].try_cast(kind)).when(p["op"] == "null", F.lit(None).cast(kind))
            if kind == "double":
                new = new.when(p["op"] == "scale", cells[name] * p["value"].try_cast("double"))
            for source in SCHEMAS["harvest_rows"].names:
                if _harvest_kind(source) == kind:
                    current = cells[source] if source in HARVEST_PATCHABLE else F.col(source).cast(kind)
                    new = new.when((p["op"] == "copy") & (p["value"] == source), current)
            out.append(F.when(p["column_name"] == name, new.otherwise(cells[name])).otherwise(cells[name]).alias(name))
        return F.struct(*out)

    start = F.struct(*[F.col(c).alias(c) for c in HARVEST_PATCHABLE])
    cells = F.when(F.col("_patches").isNull(), start).otherwise(F.aggregate("_patches", start, step))
    n = F.coalesce(F.size("_patches"), F.lit(0)).cast("long")
    changed = j.withColumn("_cells", cells).withColumn("n_patches", F.greatest(n, F.lit(0)))
    return changed.select(*[F.col(f"_cells.{c}").alias(c) if c in HARVEST_PATCHABLE else F.col(c) for c in rows.columns], "n_patches")


def harvest_corrections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Harvest answers after the field team's patches.  Patches that match no harvest row are
    written under `out` (a new folder of the work folder by default) for the team to look at."""
    out = out or run_dir(spark, "harvest_corrections")
    rows, corrections = t.harvest(spark, root), t.table(spark, root, "corrections")
    about_harvest = corrections.where((F.col("op") != "drop") & F.lower("column_name").isin(*HARVEST_PATCHABLE))
    about_harvest.join(rows, ["submission_id", "repeat_no"], "left_anti").write.mode("overwrite").parquet(f"{out}/unmatched")
    return apply_harvest_patches(rows, corrections).select("row_index", "submission_id", *HARVEST_PATCHABLE, "n_patches")
