"""Secrets in texts, with false positives removed by a random forest.

A pattern finds candidates: long runs of key-like characters with a digit, and
whatever is assigned to a name like "password".
Most are harmless (card numbers, checksums, identifiers), so a random forest
judges each by its length, its character transitions, how much of it common
words cover, the path it was found under and the words around it.  The forest
learns from labelled findings.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweather.llm.tables import Workspace

CORE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}"
AROUND = 40
#: Words that name a secret, in lower case.
NAMING = "password|passwd|pwd|secret|token|api_?key|auth|credential|private"
#: Words that name a checksum or an identifier, in lower case.
IDENTIFYING = "commit|revision|sha-?(1|256|512)|md5|checksum|digest|etag|uuid|guid|request.?id|trace.?id"
UUID = "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
ASSIGNING = rf"(?i:{NAMING})[\"']?\s{{0,4}}[=:]\s{{0,4}}"
#: A value assigned to such a name: all between quotes, or up to a space without closing punctuation.
ASSIGNED = (
    r"(?<=[=:\s\"'])(?=\S)(?:"
    rf"(?<={ASSIGNING}\")[^\"\r\n]+|(?<={ASSIGNING}')[^'\r\n]+|"
    rf"(?<={ASSIGNING})[^\s\"'](?:\S*[^\s,;.)\]}}\"'])?)"
)
CANDIDATE = f"{ASSIGNED}|{CORE}"
#: Folder and file names under which keys are usually made up.
EXAMPLES = "test|example|sample|mock|fixture|doc"
FEATURES = [
    "length", "transitions", "digit_share", "upper_share", "distinct_share", "hexadecimal",
    "word_share", "example_path", "slashes", "uuid", "named_before", "identified_before", "assigned", "quoted", "numbers_near",
]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """(id, path, nth, value, before, after) for every candidate in the whole texts.

    ``nth`` numbers a text's candidates from 0; ``before`` and ``after`` are
    the 40 characters around each.  Null and empty texts have none.
    """
    text = F.col(f"`{text_col}`")
    # looking back for a name at every word is slow, and most texts assign nothing to such a name
    assigning = text.rlike(ASSIGNING)
    found = docs.where(text.rlike(CORE) | assigning).select(
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{path_col}`").cast("string").alias("path"),
        F.when(assigning, F.regexp_extract_all(text, F.lit(f"({CANDIDATE})"), F.lit(1)))
        .otherwise(F.regexp_extract_all(text, F.lit(f"({CORE})"), F.lit(1))).alias("values"),
        F.when(assigning, F.split(text, CANDIDATE)).otherwise(F.split(text, CORE)).alias("between"),
    )
    found = found.select("id", "path", "between", F.posexplode("values").alias("nth", "value"))
    before, after = F.col("between")[F.col("nth")], F.col("between")[F.col("nth") + 1]
    return found.select("id", "path", "nth", "value", F.right(before, F.lit(AROUND)).alias("before"), F.left(after, F.lit(AROUND)).alias("after"))


def common_words(docs: DataFrame, text_col: str = "text", min_count: int = 50) -> DataFrame:
    """Words of 3 to 12 letters a-z that occur ``min_count`` times or more in the corpus."""
    words = docs.select(F.explode(F.split(F.lower(F.col(f"`{text_col}`")), "[^a-z]+")).alias("word"))
    counts = words.where(F.length("word").between(3, 12)).groupBy("word").count()
    return counts.where(F.col("count") >= min_count).select("word")


def with_features(found: DataFrame, dictionary: DataFrame, workspace: Workspace) -> DataFrame:
    """``found`` (from ``candidates``) with the forest's inputs as doubles."""
    found = workspace.save(found.withColumn("uid", F.monotonically_increasing_id()), "candidates")
    dictionary = workspace.save(dictionary, "dictionary")
    parts = found.select("uid", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("([a-z]{3,})"), F.lit(1))).alias("word"))
    covered = parts.join(dictionary, "word").groupBy("uid").agg(F.sum(F.length("word")).alias("covered"))
    value, size = F.col("value"), F.length("value")

    def share(kind: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{kind}]", "")) / size

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("double")

    before = F.lower("before")
    features = {
        "length": F.least(size, F.lit(1000)).cast("double"),
        "transitions": F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) / size,
        "digit_share": share("0-9"),
        "upper_share": share("A-Z"),
        "distinct_share": F.size(F.array_distinct(F.split(value, ""))) / size,
        "hexadecimal": flag(value.rlike("^([0-9a-f]+|[0-9A-F]+)$")),
        "word_share": F.coalesce("covered", F.lit(0)) / size,
        "example_path": flag(F.lower("path").rlike(EXAMPLES)),
        "slashes": F.regexp_count(value, F.lit("/")).cast("double"),
        "uuid": flag(value.rlike(UUID)),
        "named_before": flag(before.rlike(NAMING)),
        "identified_before": flag(before.rlike(rf"\b({IDENTIFYING})\b")),
        "assigned": flag(before.rlike(r"[=:]\s*[\"']?$")),
        "quoted": flag(before.rlike("[\"']$")),
        "numbers_near": F.regexp_count(F.concat("before", F.lit(" "), "after"), F.lit("[0-9]+")).cast("double"),
    }
    return found.join(covered, "uid", "left").withColumns(features).drop("uid", "covered")


def labels_by_format(value: Column, before: Column) -> Column:
    """1 or 0 for findings whose format settles the matter, else null.

    Keys with an issuer's prefix and values assigned to a named secret are
    secrets; plain numbers and values made of one repeated character are not,
    nor are UUIDs and values that directly follow a word like "commit" or "etag".
    """
    issued = value.rlike("^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abprs]-[0-9A-Za-z-]{10,}$")
    assigned = F.lower(before).rlike(rf"({NAMING})\s*[=:]\s*[\"']?$") & value.rlike("[0-9].*[0-9]") & value.rlike("[A-Za-z]")
    harmless = value.rlike(r"^[0-9/_+-]+$|^(.)\1+$")
    identified = value.rlike(UUID) | F.lower(before).rlike(rf"\b({IDENTIFYING})[\"']?[\s=:]{{1,4}}[\"']?$")
    return F.when(harmless, 0).when(issued | assigned, 1).when(identified, 0)


def train_forest(labelled: DataFrame, label_col: str = "label", max_rows: int = 20_000, seed: int = 3) -> PipelineModel | None:
    """Fit the forest on at most about ``max_rows`` labelled findings, picked by hash.

    Returns None unless both labels occur.
    """
    labelled = labelled.where(F.col(label_col).isin(0, 1))
    counts = {r[0]: r[1] for r in labelled.groupBy(label_col).count().collect()}
    if len(counts) < 2:
        return None
    share = min(1.0, max_rows / sum(counts.values()))
    picked = labelled.where(F.pmod(F.xxhash64("id", "nth", "value"), F.lit(1_000_000)) < int(1_000_000 * share))
    forest = RandomForestClassifier(labelCol=label_col, featuresCol="features", numTrees=30, maxDepth=6, seed=seed)
    picked = picked.select(*FEATURES, F.col(label_col).cast("double").alias(label_col))
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(picked)


def judge(found: DataFrame, forest: PipelineModel | None) -> DataFrame:
    """``found`` (with features) with ``probability`` and ``is_secret``.

    Without a forest every candidate stays, with a null probability.
    """
    if forest is None:
        judged = found.withColumn("probability", F.lit(None).cast("double"))
    else:
        judged = forest.transform(found).withColumn("probability", vector_to_array("probability")[1])
    return judged.select("id", "path", "nth", "value", "before", "after", "probability", F.coalesce(F.col("probability") >= 0.5, F.lit(True)).alias("is_secret"))
