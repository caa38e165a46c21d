"""Secret scan with a random forest that removes false positives.

Every long run of key characters is a candidate, and so is a shorter or mixed value that is assigned
to a credential's name, such as a password. A forest then tells credentials from long words,
digests and identifiers by the candidate's length and character transitions, how much of it the
dictionary covers, the words next to it and the path it came from. It is trained from labelled
findings. Where no reviewed labels are given, ``label_findings`` derives them from candidates whose
surroundings settle the case.

Defined cases: NULL and empty texts have no candidates. A secret that stands in a text twice is two
findings. An assigned value that holds long runs is a finding besides them. It ends at white space, also
within quotes. Without candidates the result is empty. If the labels hold one class only, that class is
the verdict for all.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.text import let, words
from paylake.session import checkpoint_root

SHORTEST = 20
VALUE = f"[A-Za-z0-9+/_=-]{{{SHORTEST},}}"
# Frequent words and word parts of English, German, French and Spanish.
DICTIONARY = ("the", "and", "ing", "tion", "ent", "ther", "ere", "ble", "ung", "lich", "keit", "heit", "schen", "ein", "ver",
              "ment", "que", "eau", "elle", "ation", "mente", "ado", "ción", "cion", "para", "ien", "able", "est", "con", "der")
CREDENTIAL_NAME = "(?i)(token|secret|passw|api.?key|credential|bearer|private.?key|access.?key)"
# A value assigned to such a name, where the value stands in the last word of the text.
ASSIGNMENT = CREDENTIAL_NAME + "[A-Za-z0-9_.-]*[\"']?\\s*[=:]+>?\\s*[\"']?"
ASSIGNED = f"{ASSIGNMENT}((?<=\")[^\\s\"]{{4,}}|(?<=')[^\\s']{{4,}}|(?<![\"'])[^\\s\"'=:&,;<>(){{}}\\[\\]][^\\s\"'&,;<>(){{}}\\[\\]]{{3,}})(?=\\S*$)"
# Type names, keywords and prose after a colon: "token: string".
PLAIN_WORD = "^([A-Z]?[a-z]+|[A-Z]+)[.!?]*$"
# Names of values that are no secrets, as a whole part of the name that the value itself has ("sha256=", not "shared_key=").
HARMLESS_NAME = ("(?<![A-Za-z])(?i:sha|md5|commit|checksum|digest|uuid|example|sample|dummy|placeholder)(?![a-z])"
                 "[A-Za-z0-9_.-]*[\"']?\\s*[=:]*>?\\s*[\"']?(?=\\S*$)")
TEST_PATH = "(?i)(test|example|fixture|docs?/|mock)"
FEATURES = ("length", "digits", "capitals", "vowels", "variety", "transitions", "coverage", "credential_near",
            "harmless_near", "assigned", "quoted", "test_path")


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """One row per candidate: key, ``position`` (word offset), ``value``, ``before`` and ``after`` (neighbouring words), path.

    ``text_key`` is a hash of the text, which tells rows apart that share a key or have none.
    """
    def found(tokens: Column, named: Column) -> Column:
        near = lambda i, k: F.coalesce(F.get(tokens, i + k), F.lit(""))
        before = lambda i: F.concat_ws(" ", near(i, -3), near(i, -2), near(i, -1))
        up_to = lambda i: F.concat_ws(" ", before(i), near(i, 0))
        places = F.filter(F.sequence(F.lit(0), F.size(tokens) - 1),
                          lambda i: (F.length(F.get(tokens, i)) >= SHORTEST) | (named & up_to(i).rlike(ASSIGNED)))
        return F.transform(places, lambda i: F.struct(
            i.alias("position"), F.regexp_extract_all(near(i, 0), F.lit(VALUE), F.lit(0)).alias("runs"),
            F.regexp_extract_all(up_to(i), F.lit(ASSIGNED), F.lit(2)).alias("assigned_values"),
            near(i, 0).alias("word"), before(i).alias("before"), near(i, 1).alias("after")))

    empty = F.array().cast("array<struct<position:int,runs:array<string>,assigned_values:array<string>,word:string,before:string,after:string>>")
    # The name is looked for once in the text, not again for each word.
    spans = let(F.struct(words(F.col(text)).alias("tokens"), F.col(text).rlike(CREDENTIAL_NAME).alias("named")),
                lambda doc: F.when(F.size(doc.tokens) == 0, empty).otherwise(found(doc.tokens, doc.named)))
    values = F.concat("runs", F.filter("assigned_values", lambda value: ~F.array_contains("runs", value)))
    return (docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.coalesce(F.col(path), F.lit("")).alias("path"), F.inline(spans))
            .select("doc_id", "text_key", "path", "position", F.explode(values).alias("value"), "word", "before", "after"))


def is_run(value: Column) -> Column:
    """True for a long run of key characters, false for a value that only its assignment gives away."""
    return value.rlike(f"^{VALUE}$")


def features(found: DataFrame) -> DataFrame:
    value, near = F.col("value"), F.concat_ws(" ", "before", "word")
    size = F.length(value)
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    flag = lambda condition: condition.cast("double")
    return found.withColumns({
        "length": size.cast("double"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "vowels": share("[AEIOUaeiou]"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / size,
        "transitions": share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]"),
        "coverage": 1 - F.length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")) / size,
        "credential_near": flag(near.rlike(CREDENTIAL_NAME)),
        "harmless_near": flag(near.rlike(HARMLESS_NAME)),
        "assigned": flag(~is_run(value) | near.rlike("[=:]\\s*[\"']?" + VALUE)),
        "quoted": flag(reduce(or_, [F.contains("word", F.concat(F.lit(q), value, F.lit(q))) for q in "\"'"])),
        "test_path": flag(F.col("path").rlike(TEST_PATH)),
    })


def label_findings(found: DataFrame) -> DataFrame:
    """Findings with ``label`` 1 (assigned to a credential's name, not word-like) or 0 (word-like, or named harmless)."""
    secret = (F.col("credential_near") == 1) & (F.col("harmless_near") == 0) & (F.col("digits") > 0.1) & (F.col("coverage") < 0.3)
    plain = ~is_run(F.col("value")) & F.col("value").rlike(PLAIN_WORD) & (F.col("quoted") == 0)
    harmless = (F.col("harmless_near") == 1) | ((F.col("digits") == 0) & (F.col("credential_near") == 0)) | plain
    return found.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label is not null")


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, key: str = "doc_id", text: str = "text",
                 path: str = "source", sample: int = 5000, trees: int = 20, depth: int = 5, threshold: float = 0.5) -> DataFrame:
    """Every candidate with ``score`` (chance of a real secret) and ``is_secret``.

    ``labelled`` holds findings as ``features`` returns them, with a ``label``. The forest is fitted on at
    most ``sample`` findings of each label, taken by hash; every candidate is scored.
    """
    checkpoint_root(docs.sparkSession)
    found = features(candidates(docs, key, text, path)).checkpoint(eager=True)
    labelled = label_findings(found) if labelled is None else labelled
    of_label = [labelled.where(F.col("label") == label).orderBy(F.xxhash64("value", "before")).limit(sample) for label in (0.0, 1.0)]
    training = reduce(DataFrame.unionByName, [part.select("label", *FEATURES) for part in of_label]).checkpoint(eager=True)
    classes = [row.label for row in training.select("label").distinct().collect()]
    if len(classes) < 2:
        scored = found.withColumn("score", F.lit(classes[0] if classes else 0.0))
    else:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="vector")
        forest = RandomForestClassifier(featuresCol="vector", numTrees=trees, maxDepth=depth, seed=7).fit(assembler.transform(training))
        scored = forest.transform(assembler.transform(found)).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select("doc_id", "text_key", "position", "value", "before", "after", "path", "score", (F.col("score") >= threshold).alias("is_secret"))


def redact(docs: DataFrame, findings: DataFrame, key: str = "doc_id", text: str = "text", mask: str = "[secret]") -> DataFrame:
    """The documents with every found secret replaced in the text; other columns and rows stay as they are.

    A long run is replaced wherever it stands. Any other value may be a common word, so it is replaced
    only where it is assigned to a credential's name.
    """
    masked = (findings.where("is_secret").groupBy(F.col("doc_id").alias("__key"), F.col("text_key").alias("__text_key"))
              .agg(F.collect_set(F.struct(F.length("value").alias("size"), "value")).alias("__values")))
    as_replacement = "$1" + mask.replace("\\", "\\\\").replace("$", "\\$")

    def hide(body: Column, found: Column) -> Column:
        literal = F.concat(F.lit("\\Q"), F.replace(found.value, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
        place = F.concat(F.lit(f"({ASSIGNMENT})"), literal)
        return F.when(is_run(found.value), F.replace(body, found.value, F.lit(mask))).otherwise(
            F.regexp_replace(body, place, F.lit(as_replacement)))

    # Longest first: a value may be part of another one.
    hidden = F.aggregate(F.sort_array("__values", asc=False), F.col(text), hide)
    return (docs.join(masked, F.col(key).eqNullSafe(F.col("__key")) & (F.xxhash64(text) == F.col("__text_key")), "left")
            .withColumn(text, F.when(F.col("__values").isNull(), F.col(text)).otherwise(hidden))
            .select(docs.columns))
