"""Column-set operators for wide survey exports.

Survey exports carry hundreds of columns whose names act as types ('pi_'
personal data, '_other' free-text companions, '<name>_<n>' numbered columns).
These operators resolve a column selection against the schema on the driver
(names only, never data) and apply one select or withColumns, so a change to
500 columns is one projection, not 500 plan nodes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from kulima.functions.values import SENTINEL_CODES, quoted


def resolve(
    df: DataFrame,
    *,
    names: Iterable[str] = (),
    prefix: str | Sequence[str] = (),
    suffix: str | Sequence[str] = (),
    contains: str | Sequence[str] = (),
    regex: str | None = None,
    types: Sequence[str] = (),
    exclude: Iterable[str] = (),
) -> list[str]:
    """Columns of `df` matching any of the given selectors, minus `exclude`,
    in schema order.  `types` are Spark type names ('double', 'string')."""
    as_tuple = (lambda v: (v,) if isinstance(v, str) else tuple(v))
    names, prefix, suffix, contains = set(names), as_tuple(prefix), as_tuple(suffix), as_tuple(contains)
    pattern = re.compile(regex) if regex else None
    skip = set(exclude)
    out = []
    for f in df.schema.fields:
        n = f.name
        hit = (
            n in names
            or any(n.startswith(p) for p in prefix)
            or any(n.endswith(s) for s in suffix)
            or any(c in n for c in contains)
            or (pattern is not None and pattern.search(n) is not None)
            or f.dataType.typeName() in types
        )
        if hit and n not in skip:
            out.append(n)
    return out


def select_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Keep the `keep` columns (all by default) except `drop`, in schema order."""
    wanted = set(df.columns if keep is None else keep) - set(drop)
    return df.select(*[quoted(c) for c in df.columns if c in wanted])


def clean_header(name: str) -> str | None:
    """Export header in variable form: lower-cased and trimmed, '--other--'
    as '_other2', a trailing '/' removed; a header still holding '--' is an
    option dummy and gives None."""
    v = name.strip().lower().replace("--other--", "_other2")
    v = v[:-1] if v.endswith("/") else v
    return None if "--" in v else v


def normalize_names(df: DataFrame) -> DataFrame:
    """Headers in variable form; option dummies dropped; a collision raises."""
    pairs = [(c, clean_header(c)) for c in df.columns]
    kept = [(c, n) for c, n in pairs if n is not None]
    seen: dict[str, str] = {}
    for c, n in kept:
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {c!r} both become {n!r}")
        seen[n] = c
    return df.select(*[F.col(quoted(c)).alias(n) for c, n in kept])


def rename_from_labels(df: DataFrame, labels: Mapping[str, str], mode: str = "exact") -> DataFrame:
    """Columns named by question text renamed to their variable names.

    `labels` maps question text to variable (one case's codebook, collected:
    it is form-sized).  'exact' also renames 'label/option' headers to
    'variable/option'; 'prefix' uses the longest label the header starts with.  Two columns never get one name."""
    ordered = sorted(labels.items(), key=lambda kv: -len(kv[0]))
    out: dict[str, str] = {}
    for c in df.columns:
        new = labels.get(c)
        if new is None and mode == "exact" and "/" in c:
            head, _, option = c.rpartition("/")
            if head in labels:
                new = f"{labels[head]}/{option}"
        if new is None and mode == "prefix":
            new = next((v for k, v in ordered if c.startswith(k)), None)
        name = new or c
        if name in out:
            raise ValueError(f"columns {out[name]!r} and {c!r} both become {name!r}")
        out[name] = c
    return df.select(*[F.col(quoted(c)).alias(name) for name, c in out.items()])


def rename_if_present(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns of `mapping` that `df` has; others are skipped."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def empty_column_names(df: DataFrame, cols: Sequence[str] | None = None) -> list[str]:
    """Columns that are NULL in every row: one aggregate pass, one row back."""
    cols = list(df.columns if cols is None else cols)
    if not cols:
        return []
    counts = df.agg(*[F.count(F.col(quoted(c))).alias(f"_{i}") for i, c in enumerate(cols)]).first()
    return [c for i, c in enumerate(cols) if counts[f"_{i}"] == 0]


def drop_empty_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return df.drop(*empty_column_names(df, cols))


def cast_by_codebook(df: DataFrame, numeric: Iterable[str]) -> DataFrame:
    """Numeric questions (integer and decimal in the codebook) as doubles;
    text that is not a number becomes NULL."""
    wanted = set(numeric)
    return df.select(
        *[F.col(quoted(c)).try_cast("double").alias(c) if c in wanted else F.col(quoted(c)) for c in df.columns]
    )


def derive(df: DataFrame, cols: Sequence[str], fn: Callable[[Column], Column], suffix: str = "") -> DataFrame:
    """Apply `fn` to each column of `cols` in one projection; with a suffix
    the results are added as new columns instead of replacing them."""
    return df.withColumns({f"{c}{suffix}": fn(F.col(quoted(c))) for c in cols})


def fill_nulls(df: DataFrame, cols: Sequence[str], value=0) -> DataFrame:
    return df.fillna(value, subset=list(cols))


# Text answers that mean "no answer", after lower-casing and trimming.
NO_ANSWER_TEXTS = ("i don't know", "i prefer not to say")


def null_answer_codes(df: DataFrame, cols: Sequence[str] | None = None, codes=SENTINEL_CODES,
                      texts=NO_ANSWER_TEXTS) -> DataFrame:
    """Numeric codes (don't know, refused, outlier) and no-answer texts as NULL
    in the given columns (all numeric and text columns by default)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = set(cols if cols is not None else [c for c, t in types.items() if isinstance(t, (NumericType, StringType))])
    out = []
    for c in df.columns:
        col = F.col(quoted(c))
        if c in cols and isinstance(types[c], NumericType):
            col = F.when(col.isin(*codes), F.lit(None)).otherwise(col)
        elif c in cols and isinstance(types[c], StringType):
            col = F.when(F.lower(F.trim(col)).isin(*texts), F.lit(None)).otherwise(col)
        out.append(col.cast(types[c]).alias(c))
    return df.select(*out)


def merge_other(df: DataFrame) -> DataFrame:
    """Append each free-text companion ('x_other', 'x_other2') to its answer
    'x' with '|' and drop the companion; only where 'x' exists."""
    companions = {}
    for c in df.columns:
        m = re.fullmatch(r"(.+)_other2?", c)
        if m and m.group(1) in df.columns:
            companions.setdefault(m.group(1), []).append(c)
    if not companions:
        return df

    def merged(x: str) -> Column:
        parts = [F.when(F.col(quoted(p)) != "", F.col(quoted(p))) for p in [x, *companions[x]]]
        joined = F.concat_ws("|", *parts)
        return F.when(joined != "", joined)

    dropped = {c for cs in companions.values() for c in cs}
    return df.select(*[merged(c).alias(c) if c in companions else F.col(quoted(c)) for c in df.columns
                       if c not in dropped])


def recode(col: Column | str, mapping: Mapping[str, str], default: Column | str | None = None,
           normalize: bool = True) -> Column:
    """Map spellings to standard values (lower-cased and trimmed first when
    `normalize`); unmapped values give `default` (NULL, a literal or a column)."""
    c = F.col(col) if isinstance(col, str) else col
    key = F.trim(F.lower(c)) if normalize else c
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    hit = F.try_element_at(F.create_map(*pairs), key)
    if default is None:
        return hit
    return F.coalesce(hit, F.lit(default) if isinstance(default, str) else default)


def decode_choices(df: DataFrame, col: str, choices: DataFrame, list_name: str, out: str | None = None) -> DataFrame:
    """Add the label of `col`'s code from the case's choice list `list_name`
    (an unknown code gives NULL).  The choice table is form-sized."""
    ch = choices.filter(F.col("list_name") == list_name).groupBy("case_id", "code").agg(
        F.min_by("label", "choice_id").alias(out or f"{col}_label"))
    return df.join(ch.withColumnRenamed("code", f"_{col}_code"),
                   (df["case_id"] == ch["case_id"]) & (df[col] == F.col(f"_{col}_code")), "left").drop(
        ch["case_id"], f"_{col}_code")


def split_repeats(df: DataFrame, key: str, repeat_no: str, groups: Mapping[str, Sequence[str]]) -> dict[str, DataFrame]:
    """An export with repeat groups inline (parent answers on the first row of
    each submission, repeat answers on every row) split into a parent table
    and one child table per group: parent = repeat 1 without group columns;
    child = key, repeat number and the group's columns where any is filled."""
    group_cols = {c for cs in groups.values() for c in cs}
    parent = df.filter(F.col(repeat_no) == 1).select(*[quoted(c) for c in df.columns if c not in group_cols])
    out = {"parent": parent}
    for name, cols in groups.items():
        filled = None
        for c in cols:
            f = F.col(quoted(c)).isNotNull()
            filled = f if filled is None else filled | f
        out[name] = df.filter(filled).select(key, repeat_no, *[quoted(c) for c in cols])
    return out


def sort_rows(df: DataFrame, cols: Sequence[str], descending: bool = False, limit: int | None = None) -> DataFrame:
    """Rows ordered by `cols` with NULLs last; an optional head of the order."""
    order = [F.col(quoted(c)).desc_nulls_last() if descending else F.col(quoted(c)).asc_nulls_last() for c in cols]
    out = df.orderBy(*order)
    return out.limit(limit) if limit is not None else out


def format_number(col: Column | str, digits: int = 2) -> Column:
    """A number rounded half to even and printed without an exponent."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c, digits).cast(f"decimal(38,{digits})").cast("string")


def crosstab(df: DataFrame, dims: Sequence[str], complete: bool = False) -> DataFrame:
    """Counts per observed combination of `dims`; with `complete`, every
    combination of the observed levels (missing ones as 0).  The levels of
    each dimension are collected, so `complete` is for low-cardinality
    dimensions only."""
    counts = df.groupBy(*dims).agg(F.count(F.lit(1)).alias("n"))
    if not complete:
        return counts
    grid = None
    for d in dims:
        levels = [r[0] for r in df.select(d).distinct().collect()]
        grid = (df.sparkSession.createDataFrame([(v,) for v in levels], df.select(d).schema)
                if grid is None else grid.withColumn(d, F.explode(F.array(*[F.lit(v) for v in levels]))))
    keys = [F.col(f"g.{d}").eqNullSafe(F.col(f"c.{d}")) for d in dims]
    cond = keys[0]
    for k in keys[1:]:
        cond = cond & k
    j = grid.alias("g").join(counts.alias("c"), cond, "left")
    return j.select(*[F.col(f"g.{d}").alias(d) for d in dims], F.coalesce(F.col("c.n"), F.lit(0)).alias("n"))
