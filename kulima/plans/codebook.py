"""Form definitions across survey cases: clean, render, compare and complete.

All cases live in one codebook table keyed by (case_id, variable), so every
comparison between cases is a join or an aggregate over the whole catalogue,
not a loop over files.  The codebook and the case table do not grow with the
number of interviews (one form per case); windows per case are bounded by the
form length.  Joins against interview-sized data use the interview schema
(column names), never the interview rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kulima.functions import lower_trim, split_options
from kulima.operators.relational import union_by_name, with_each
from kulima.plans import _tables as t
from kulima.sources.tables import SCHEMAS

# qtype values that mark structure rather than questions.
STRUCTURE_TYPES = ("note", "begin_group", "end_group")


def _form_order() -> Window:
    return Window.partitionBy("case_id").orderBy("row_no", "entry_id")


def question_kind(qtype: Column) -> Column:
    return (
        F.when(qtype.isin("integer", "decimal"), "numeric")
        .when(qtype.startswith("select_one"), "single")
        .when(qtype.startswith("select_multiple"), "multi")
        .otherwise("text")
    )


def choice_list_name(qtype: Column) -> Column:
    name = F.regexp_extract(qtype, r"^select_(?:one|multiple)\s+(\S+)", 1)
    return F.when(name != "", name)


def normalized_codebook(spark: SparkSession, root: str) -> DataFrame:
    """Codebook with sections filled down and structure rows removed."""
    cb = t.table(spark, root, "codebook")
    w = _form_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = cb.withColumn("section", F.last("section", ignorenulls=True).over(w))
    q = F.col("qtype")
    return filled.filter(~q.isin(*STRUCTURE_TYPES)).select(
        "entry_id", "case_id", "section", lower_trim("variable").alias("variable"), F.trim("label").alias("label"),
        question_kind(q).alias("kind"), choice_list_name(q).alias("list_name"),
    )


def codebook_normalized(spark: SparkSession, root: str) -> DataFrame:
    return normalized_codebook(spark, root)


def case_table(spark: SparkSession, root: str) -> DataFrame:
    return t.cases(spark, root)


def rendered_questions(spark: SparkSession, root: str) -> DataFrame:
    """Question text with the case's crop and company filled in."""
    cb = t.table(spark, root, "codebook").select("entry_id", "case_id", "label")
    j = cb.join(case_table(spark, root).select("case_id", "crop", "company"), "case_id", "left")
    q = F.replace(F.replace(F.col("label"), F.lit("[crop]"), F.col("crop")), F.lit("[company]"), F.col("company"))
    return j.select("entry_id", q.alias("question"))


def _words(text: Column | str) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")


def language_profiles(labels: DataFrame) -> DataFrame:
    """(word, local_language, local): how far a word belongs to the local language of its cases.

    English questions are asked in all cases, so their words turn up beside every local
    language; a local word turns up beside its own only.  `labels` has label and local_language."""
    seen = labels.select("local_language", F.explode(_words("label")).alias("word")).distinct()
    beside = seen.groupBy("word").agg(F.count("local_language").alias("n"))
    languages = labels.agg(F.count_distinct("local_language").alias("languages"))
    shares = seen.join(beside, "word").join(F.broadcast(languages), F.lit(True))  # one row
    others = F.try_divide(F.col("n") - 1, F.col("languages") - 1)
    return shares.select("word", "local_language", (1 - F.coalesce(others, F.lit(1.0))).alias("local"))


def without_translation(labels: DataFrame, profiles: DataFrame) -> DataFrame:
    """`labels` (entry_id, label, local_language) with label_english, removed_text, removed_language and stripped.

    A label splits on the first slash with white space on both sides ('label/option' stays whole).  The
    half whose words belong more to the local language goes, the second one on a tie.  Where both
    halves do, there is no English half: the label stays whole."""
    parts = F.split(F.col("label"), r"\s+/\s+", 2)
    halves = labels.where(F.size(parts) == 2).select("entry_id", "local_language", F.posexplode(parts).alias("half", "text"))
    words = halves.select("entry_id", "local_language", "half", F.explode(_words("text")).alias("word"))
    scores = words.join(profiles, ["word", "local_language"], "left").groupBy("entry_id").agg(
        *[F.coalesce(F.avg(F.when(F.col("half") == i, F.coalesce("local", F.lit(1.0)))), F.lit(0.0)).alias(f"local_{i}") for i in (0, 1)])
    first, second = F.trim(parts[0]), F.trim(parts[1])
    english = F.least("local_0", "local_1") < LOCAL
    two = F.coalesce((F.size(parts) == 2) & english, F.lit(False))
    keep_second = F.col("local_1") < F.col("local_0")
    return labels.join(scores, "entry_id", "left").select(
        *labels.columns,
        F.when(~two, F.col("label")).when(keep_second, second).otherwise(first).alias("label_english"),
        F.when(two, F.when(keep_second, first).otherwise(second)).alias("removed_text"),
        F.when(two, F.col("local_language")).alias("removed_language"), two.alias("stripped"),
    )


# A half whose words belong to the local language by this share or more isn't English.
LOCAL = 0.9


def translation_stripped(spark: SparkSession, root: str) -> DataFrame:
    """Bilingual labels reduced to their English half, by word profiles of each case's local language."""
    cases = case_table(spark, root).select("case_id", "local_language")
    labels = t.table(spark, root, "codebook").select("entry_id", "case_id", "label").join(cases, "case_id", "left")
    return without_translation(labels, language_profiles(labels)).select(
        "entry_id", "case_id", "label", "label_english", "removed_text", "removed_language", "stripped")


def question_entries(spark: SparkSession, root: str) -> DataFrame:
    """(case_id, variable, label) of question rows; group rows left out."""
    cb = t.table(spark, root, "codebook").filter(F.col("qtype") != "begin_group")
    return cb.select("case_id", lower_trim("variable").alias("variable"), "label", "entry_id")


def same_crop_pairs(spark: SparkSession, root: str, ordered: bool) -> DataFrame:
    """(case_a, case_b) of different cases growing the same crop."""
    c = t.cases(spark, root).select("case_id", "crop")
    a = c.select(F.col("case_id").alias("case_a"), F.col("crop").alias("_crop"))
    b = c.select(F.col("case_id").alias("case_b"), F.col("crop").alias("_crop_b"))
    cond = (F.col("_crop") == F.col("_crop_b")) & (
        (F.col("case_a") < F.col("case_b")) if ordered else (F.col("case_a") != F.col("case_b"))
    )
    return a.join(b, cond).select("case_a", "case_b")


def question_drift(spark: SparkSession, root: str) -> DataFrame:
    """Questions asked under the same variable with different wording in two
    cases of the same crop, with a 0-100 similarity from the edit distance."""
    e = question_entries(spark, root)
    pairs = same_crop_pairs(spark, root, ordered=True)
    a = e.select(F.col("case_id").alias("case_a"), "variable", F.col("label").alias("label_a"))
    b = e.select(F.col("case_id").alias("case_b"), "variable", F.col("label").alias("label_b"))
    j = a.join(pairs, "case_a").join(b, ["case_b", "variable"]).filter(F.col("label_a") != F.col("label_b"))
    dist = F.levenshtein("label_a", "label_b")
    sim = F.lit(100.0) - F.bround(F.try_divide(100.0 * dist, F.length("label_a")), 1)
    return j.select("case_a", "case_b", "variable", sim.alias("similarity"))


def english_part(label: str) -> Column:
    """The text before the first slash between white space, trimmed and lower-cased."""
    return lower_trim(F.regexp_extract(label, r"(?s)^(.*?)(?:\s/\s.*)?$", 1))


def inferred_renames(spark: SparkSession, root: str) -> DataFrame:
    """Variables renamed between cases: same English question text as exactly one
    entry of the library case (the first case), under another name."""
    e = question_entries(spark, root).withColumn("_label", english_part("label"))
    library_case = e.agg(F.min("case_id")).first()[0]  # one id from the fixed codebook
    lib = e.filter(F.col("case_id") == library_case).select("variable", "_label")
    unique_labels = lib.groupBy("_label").agg(F.count(F.lit(1)).alias("_n"), F.min("variable").alias("new_name")).filter(
        F.col("_n") == 1
    )
    others = e.filter(F.col("case_id") != library_case).select("case_id", "variable", "_label")
    unknown = others.join(lib.select("variable").distinct(), "variable", "left_anti")
    j = unknown.join(unique_labels, "_label")
    return j.select("case_id", F.col("variable").alias("old_name"), "new_name").distinct()


# Interview columns that identify the row rather than answer a question.
ID_COLUMNS = ("submission_id", "case_id", "uuid", "submitted_at", "row_no")


def interview_columns(spark: SparkSession, root: str) -> DataFrame:
    """(case_id, name) for every answer column of the interview table and
    every case that has interviews."""
    names = [c for c in t.interviews(spark, root).columns if c not in ID_COLUMNS]
    cases = t.interviews(spark, root).select("case_id").distinct()
    return with_each(cases, "name", names)


def required_variables(registry: DataFrame) -> list[str]:
    """The variables that a dashboard needs from the survey itself: marked required
    and calculated by no source.  The registry is a fixed table of names."""
    per_name = registry.groupBy(lower_trim("variable").alias("name")).agg(
        F.max("required").alias("required"), F.max(F.col("source") == "calculated").alias("calculated"))
    return sorted(r["name"] for r in per_name.where("required and not calculated").collect())


def missing_required_variables(spark: SparkSession, root: str) -> DataFrame:
    """Per case, required variables that the interviews have no column for or no answer to,
    or that its codebook has no question for, with the number of cases that share the gap.

    The answers of all variables are counted in one scan of the interviews."""
    names = required_variables(t.table(spark, root, "variable_registry"))
    interviews = t.interviews(spark, root)
    columns = {c.lower(): c for c in interviews.columns}

    def filled(name: str) -> Column:
        if name not in columns:
            return F.lit(None).cast("long")
        column = F.col(columns[name])
        return F.count(F.when(F.trim(column.cast("string")) != "", 1))

    counts = interviews.groupBy("case_id").agg(
        F.array(*[F.struct(F.lit(n).alias("variable"), filled(n).alias("answers")) for n in names]).alias("_all"))
    each = counts.select("case_id", F.inline("_all"))
    asked = codebook_entries(spark, root).select("case_id", F.col("name").alias("variable"), F.lit(True).alias("asked")).distinct()
    problem = (
        F.when(F.col("answers").isNull(), "no column").when(F.col("answers") == 0, "no answers").when(F.col("asked").isNull(), "no question")
    )
    gaps = each.join(asked, ["case_id", "variable"], "left").select("case_id", "variable", problem.alias("problem")).where("problem is not null")
    shared = gaps.groupBy("variable", "problem").agg(F.count(F.lit(1)).alias("n_cases"))
    return gaps.join(shared, ["variable", "problem"]).select("case_id", "variable", "problem", "n_cases")


def codebook_entries(spark: SparkSession, root: str) -> DataFrame:
    cb = t.table(spark, root, "codebook").filter(~F.col("qtype").isin(*STRUCTURE_TYPES))
    return cb.select("case_id", lower_trim("variable").alias("name")).distinct()


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per case: columns the codebook does not describe and entries no column
    uses, with the number of cases sharing each gap."""
    cols = interview_columns(spark, root).withColumn("_col", F.lit(True))
    ents = codebook_entries(spark, root).withColumn("_ent", F.lit(True))
    j = cols.join(ents, ["case_id", "name"], "full")
    status = F.when(F.col("_ent").isNull(), "undocumented").when(F.col("_col").isNull(), "unused")
    gaps = j.select("case_id", "name", status.alias("status")).filter(F.col("status").isNotNull())
    shared = gaps.groupBy("name", "status").agg(F.count(F.lit(1)).alias("n_cases"))
    return gaps.join(shared, ["name", "status"]).select("case_id", "name", "status", "n_cases")


def codebook_set_difference(spark: SparkSession, root: str) -> DataFrame:
    e = question_entries(spark, root).select("case_id", "variable").distinct()
    pairs = same_crop_pairs(spark, root, ordered=False)
    a = e.withColumnRenamed("case_id", "case_a").join(pairs, "case_a")
    b = e.withColumnRenamed("case_id", "case_b")
    return a.join(b, ["case_b", "variable"], "left_anti").select("case_a", "case_b", "variable")


# Calculated variables the cleaning job adds to every delivery, with the
# description written into the completed codebook.
CALCULATED_VARIABLES = (
    ("farm_size", "Farm size as a number, in the interview's land unit"),
    ("farm_acres", "Farm size in acres"),
    ("crop_acres", "Focus-crop area in acres"),
    ("crop_ha", "Focus-crop area in hectares"),
    ("produced_kg", "Focus-crop production in kilograms per year"),
    ("sold_kg", "Focus-crop sales in kilograms per year"),
    ("revenue", "Focus-crop revenue per year"),
    ("yield_kg_ha", "Focus-crop yield in kilograms per hectare"),
    ("labour", "Yearly labour cost of the focus crop"),
    ("inputs", "Yearly input cost of the focus crop"),
    ("other", "Other yearly costs of the focus crop"),
    ("total", "Total yearly cost of the focus crop"),
    ("crop_income", "Net focus-crop income per year"),
    ("other_crop_income", "Net income from other crops per year"),
    ("livestock_net", "Net livestock income per year"),
    ("general", "Yearly general farm costs (equipment and loan interest)"),
    ("off_farm", "Yearly off-farm income"),
    ("farm_income", "Net farm income per year"),
    ("household_income", "Actual household income per year"),
    ("benchmark_year", "Yearly living-income benchmark of the household"),
    ("gap", "Living-income benchmark less household income; negative above the benchmark"),
    ("n_practices", "Number of good practices adopted"),
    ("recurring", "The farmer was on the previous round's list"),
    ("qty_sold", "Focus-crop quantity sold per year, in the units reported"),
    ("first_unit_sold", "Unit of the first focus-crop sale"),
    ("value_produced", "Value of the whole focus-crop harvest at the reported prices"),
    ("hired", "Yearly cost of hired day labour"),
    ("family", "Yearly value of family labour at the day rates of hired labour"),
    ("crop_income_sold_only", "Net focus-crop income per year, 0 without sales"),
    ("household_income_all", "Household income per year, also where the crop answers are incomplete"),
    ("equivalents", "Adult equivalents in the household"),
    ("benchmark_usd", "Yearly living-income benchmark of the household in US dollars"),
    ("gap_usd", "Living-income gap in US dollars"),
    ("labour_types_all", "Kinds of labour used, with the free-text answer"),
    ("n_members", "Members listed in the household roster"),
    ("practice_labels", "Labels of the practices ticked"),
)

NO_QUESTION = "no question available"


def completed_codebook(spark: SparkSession, root: str, delivered: DataFrame | None = None) -> DataFrame:
    """A description for every delivered column of every case.

    `delivered` holds (case_id, name) of the delivered columns; by default the
    interview answer columns plus the calculated variables.  Each column takes
    the codebook label of the same variable (source 'codebook'); a free-text
    companion '<x>_other' without an entry inherits its parent's label
    (source 'companion'); a calculated variable its description (source
    'calculated'); anything else reads 'no question available'."""
    if delivered is None:
        cases = t.interviews(spark, root).select("case_id").distinct()
        calc = with_each(cases, "name", [n for n, _ in CALCULATED_VARIABLES])
        delivered = interview_columns(spark, root).unionByName(calc)
    cb = t.table(spark, root, "codebook").filter(~F.col("qtype").isin(*STRUCTURE_TYPES))
    labels = cb.groupBy("case_id", lower_trim("variable").alias("name")).agg(
        F.min_by("label", "entry_id").alias("_label"), F.min_by("qtype", "entry_id").alias("qtype")
    )
    parents = labels.select("case_id", F.col("name").alias("_parent"), F.col("_label").alias("_parent_label"))
    # The registry describes most variables; the rest of what the cleaning job calculates is described here.
    order = F.struct(F.col("source") != "calculated", "registry_id")
    known = t.table(spark, root, "variable_registry").where(F.trim("label") != "").groupBy(lower_trim("variable").alias("name")).agg(
        F.min_by("label", order).alias("_registered"), F.min_by("source", order).alias("_from"))
    own = spark.createDataFrame(list(CALCULATED_VARIABLES), "name string, _own string")
    calc_desc = known.join(own, "name", "full").select(
        "name", F.coalesce("_registered", "_own").alias("_calc"), F.coalesce("_from", F.lit("calculated")).alias("_from"))
    d = delivered.withColumn("_parent", F.regexp_extract("name", r"^(.+)_other2?$", 1))
    j = (
        d.join(labels, ["case_id", "name"], "left")
        .join(parents, ["case_id", "_parent"], "left")
        .join(calc_desc, "name", "left")
    )
    label = F.coalesce(
        F.col("_label"), F.concat(F.col("_parent_label"), F.lit(" (other, specify)")), F.col("_calc"), F.lit(NO_QUESTION)
    )
    source = (
        F.when(F.col("_label").isNotNull(), "codebook")
        .when(F.col("_parent_label").isNotNull(), "companion")
        .when(F.col("_calc").isNotNull(), F.col("_from"))
        .otherwise("none")
    )
    return j.select("case_id", "name", label.alias("label"), "qtype", source.alias("source"))


def multi_select_options(spark: SparkSession, root: str) -> DataFrame:
    """Options used in each case's practice multi-select, with interview counts."""
    iv = t.interviews(spark, root).select("case_id", F.explode(split_options("practices", r"[|\s]+")).alias("option"))
    return iv.groupBy("case_id", "option").agg(F.count(F.lit(1)).alias("n"))


PEOPLE_COLUMNS = ("case_id", "farmer_name", "phone", "gender", "region", "village")


def stacked_people(spark: SparkSession, root: str) -> DataFrame:
    """Roster farmers and interviewed farmers in one table, matched by name."""
    r = t.table(spark, root, "farmer_roster").select(
        F.lit("roster").alias("source"), F.col("roster_id").alias("id"), *PEOPLE_COLUMNS, "organisation"
    )
    i = t.interviews(spark, root).select(F.lit("interview").alias("source"), F.col("submission_id").alias("id"),
                                         *PEOPLE_COLUMNS)
    return union_by_name([r, i])


# ---------------------------------------------------------------- reference SQL

CODEBOOK_NORMALIZED_SQL = """
WITH f AS (SELECT *, last_value(section IGNORE NULLS) OVER (PARTITION BY case_id ORDER BY row_no, entry_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sec FROM codebook)
SELECT entry_id, case_id, sec AS section, lower(trim(variable)) AS variable, trim(label) AS label,
  CASE WHEN qtype IN ('integer', 'decimal') THEN 'numeric' WHEN starts_with(qtype, 'select_one') THEN 'single'
       WHEN starts_with(qtype, 'select_multiple') THEN 'multi' ELSE 'text' END AS kind,
  nullif(regexp_extract(qtype, '^select_(?:one|multiple)\\s+(\\S+)', 1), '') AS list_name
FROM f WHERE qtype NOT IN ('note', 'begin_group', 'end_group')
"""

RENDERED_QUESTIONS_SQL = """
SELECT entry_id, replace(replace(label, '[crop]', crop), '[company]', company) AS question
FROM codebook LEFT JOIN survey_cases USING (case_id)
"""

QUESTION_DRIFT_SQL = """
WITH e AS (SELECT case_id, lower(trim(variable)) AS variable, label, crop FROM codebook JOIN survey_cases USING (case_id)
           WHERE qtype <> 'begin_group')
SELECT a.case_id AS case_a, b.case_id AS case_b, a.variable,
       100 - round_even(100.0 * levenshtein(a.label, b.label) / length(a.label), 1) AS similarity
FROM e a JOIN e b ON a.crop = b.crop AND a.case_id < b.case_id AND a.variable = b.variable AND a.label <> b.label
"""

INFERRED_RENAMES_SQL = r"""
WITH e AS (SELECT case_id, lower(trim(variable)) AS variable,
                  lower(trim(regexp_split_to_array(label, '\s/\s')[1])) AS lab FROM codebook
           WHERE qtype <> 'begin_group'),
lib AS (SELECT * FROM e WHERE case_id = (SELECT min(case_id) FROM e)),
u AS (SELECT lab, min(variable) AS new_name FROM lib GROUP BY lab HAVING count(*) = 1)
SELECT DISTINCT o.case_id, o.variable AS old_name, u.new_name
FROM e o JOIN u ON o.lab = u.lab
WHERE o.case_id <> (SELECT min(case_id) FROM e) AND o.variable NOT IN (SELECT variable FROM lib)
"""

_ANSWER_COLUMNS = [f.name for f in SCHEMAS["interviews"].fields if f.name not in ID_COLUMNS]

COVERAGE_REPORT_SQL = f"""
WITH c AS (SELECT case_id, name FROM (SELECT DISTINCT case_id FROM interviews)
           CROSS JOIN (VALUES {", ".join(f"('{n}')" for n in _ANSWER_COLUMNS)}) AS v(name)),
e AS (SELECT DISTINCT case_id, lower(trim(variable)) AS name FROM codebook
      WHERE qtype NOT IN ('note', 'begin_group', 'end_group')),
g AS (SELECT case_id, name, 'undocumented' AS status FROM c WHERE (case_id, name) NOT IN (SELECT (case_id, name) FROM e)
      UNION ALL
      SELECT case_id, name, 'unused' FROM e WHERE (case_id, name) NOT IN (SELECT (case_id, name) FROM c))
SELECT case_id, name, status, count(*) OVER (PARTITION BY name, status) AS n_cases FROM g
"""

CODEBOOK_SET_DIFFERENCE_SQL = """
WITH e AS (SELECT DISTINCT case_id, lower(trim(variable)) AS variable FROM codebook WHERE qtype <> 'begin_group'),
p AS (SELECT a.case_id AS case_a, b.case_id AS case_b FROM survey_cases a JOIN survey_cases b
      ON a.crop = b.crop AND a.case_id <> b.case_id)
SELECT p.case_a, p.case_b, e.variable FROM p JOIN e ON e.case_id = p.case_a
WHERE NOT EXISTS (SELECT 1 FROM e e2 WHERE e2.case_id = p.case_b AND e2.variable = e.variable)
"""

MULTI_SELECT_OPTIONS_SQL = """
WITH o AS (SELECT DISTINCT submission_id, case_id, trim(unnest(regexp_split_to_array(practices, '[|\\s]+'))) AS option
           FROM interviews WHERE practices IS NOT NULL)
SELECT case_id, option, count(*) AS n FROM o WHERE option <> '' GROUP BY ALL
"""

STACKED_PEOPLE_SQL = """
SELECT 'roster' AS source, roster_id AS id, case_id, farmer_name, phone, gender, region, village, organisation
FROM farmer_roster
UNION ALL
SELECT 'interview', submission_id, case_id, farmer_name, phone, gender, region, village, NULL FROM interviews
"""

_INTERVIEW_NAMES = SCHEMAS["interviews"].names

MISSING_REQUIRED_VARIABLES_SQL = f"""
WITH req AS (SELECT lower(trim(variable)) AS variable FROM variable_registry GROUP BY 1
             HAVING bool_or(required) AND NOT bool_or(source = 'calculated')),
cols AS (SELECT * FROM (VALUES {", ".join(f"('{n}')" for n in _INTERVIEW_NAMES)}) AS v(variable)),
answered AS (SELECT DISTINCT case_id, variable FROM (
    {" UNION ALL ".join(f"SELECT case_id, '{n}' AS variable FROM interviews WHERE trim(CAST({n} AS VARCHAR)) <> ''" for n in _INTERVIEW_NAMES)})),
asked AS (SELECT DISTINCT case_id, lower(trim(variable)) AS variable FROM codebook
          WHERE qtype NOT IN ('note', 'begin_group', 'end_group')),
gap AS (SELECT c.case_id, r.variable, CASE WHEN r.variable NOT IN (FROM cols) THEN 'no column'
          WHEN (c.case_id, r.variable) NOT IN (SELECT (case_id, variable) FROM answered) THEN 'no answers'
          WHEN (c.case_id, r.variable) NOT IN (SELECT (case_id, variable) FROM asked) THEN 'no question' END AS problem
        FROM (SELECT DISTINCT case_id FROM interviews) c CROSS JOIN req r)
SELECT case_id, variable, problem, count(*) OVER (PARTITION BY variable, problem) AS n_cases FROM gap WHERE problem IS NOT NULL
"""
