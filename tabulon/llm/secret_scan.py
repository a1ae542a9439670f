"""Secrets in documents: candidates by pattern, false positives removed by a random forest.

Any long run of letters, digits and a few signs with a digit in it is a candidate,
and so is whatever is assigned to a name like password, secret, token or key.
Most are checksums, numbers and identifiers.  A forest trained on labelled
findings tells them apart by length, character transitions, how much of the
candidate common words cover, the document's path, and the words next to it.
Everything runs as column expressions and ``pyspark.ml`` stages.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.tables import stored

MIN_CHARS = 16
RUN = rf"(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{{{MIN_CHARS},}}={{0,2}}"
#: What leads to a value: the end of a credential's name, an equals sign or colon, a quote.
ASSIGNED = r"(?i)((?:passw(?:or)?d|pwd|passphrase|secret|token|key)s?[\"']?\s*[:=]{1,2}>?\s*[\"']?)(?=[^\s\"'])"
#: Put before such values while a text is cut into words; no character of any script.
MARK = "\uffff"
#: A value ends at its closing quote or, without quotes, before closing signs and the next assignment.
VALUE = rf"(?<=\"{MARK})[^\s\"]+|(?<='{MARK})[^\s']+|(?<={MARK})(?:(?![&,;][\w-]+=)[^\s\"'])*(?<![.,;:)}}\]{MARK}])"
CANDIDATE = rf"(?:{VALUE})(?<!{MARK})|{RUN}"
#: Changes between lower case, upper case, digits and signs.
TRANSITION = "|".join(f"(?<=[{one}])(?=[{other}])" for one, other in permutations(("a-z", "A-Z", "0-9", "^a-zA-Z0-9"), 2))
TRIAL_PATH = r"(?i)test|example|sample|fixture|mock|docs?/"
DICTIONARY_WORDS = 500
NEIGHBOUR_SLOTS = 256
MEASURES = ["length", "transitions", "digits", "upper", "variety", "coverage", "trial_path"]
TREES = 40
DEPTH = 8


def common_words(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """About ``size`` of the most frequent words of at least four letters, counted over all documents."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{4,12}\b"), F.lit(0))
    word = docs.select(F.explode(words).alias("word"))
    top = word.agg(F.expr(f"approx_top_k(word, {size}, {20 * size})").alias("top")).first()["top"]
    return sorted(item["item"] for item in top)


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Every candidate of every text with its surroundings.

    Columns: those of ``docs`` but ``text`` and ``path``, then ``word`` (the
    number of the word that holds it, from 0), ``part`` (its number among the
    candidates of that word, from 0), ``candidate``, ``neighbours`` (the letters of
    two words before it, of what stands before it in its own word, back to the
    candidate before, and of the word after it) and ``path``.
    """
    marked = F.regexp_replace(F.translate("text", MARK, "\ufffd"), ASSIGNED, f"$1{MARK}")
    words = F.split(marked, r"[ \t-\r]+")
    letters = lambda word: F.lower(F.regexp_replace(F.coalesce(word, F.lit("")), "[^A-Za-z]", ""))
    word = lambda i: F.try_element_at(F.col("_words"), i + 1)

    def surroundings(i: Column) -> Column:
        before = [letters(F.when(i >= n, word(F.greatest(i - n, F.lit(0))))) for n in (2, 1)]
        return F.struct(
            i.alias("word"), word(i).alias("text"), F.array(*before).alias("before"), letters(word(i + 1)).alias("after")
        )

    def part(candidate: Column, lead: Column) -> Column:
        return F.struct(candidate.alias("candidate"), letters(lead).alias("lead"))

    kept = [c for c in docs.columns if c not in ("text", path)]
    numbers = F.sequence(F.lit(0), F.size("_words") - 1)
    holds = F.filter(numbers, lambda i: word(i).contains(MARK) | (F.length(word(i)) >= MIN_CHARS) & word(i).rlike(RUN))
    found = docs.where(F.col("text").rlike(RUN) | F.col("text").rlike(ASSIGNED)).select(*kept, F.col(path).alias("_path"), words.alias("_words"))
    each = found.select(*kept, "_path", F.explode(F.transform(holds, surroundings)).alias("_at"))
    # Between the candidates of a word stand the pieces it splits into; the last piece leads to none.
    parts = F.zip_with(F.regexp_extract_all("_at.text", F.lit(CANDIDATE), F.lit(0)), F.split("_at.text", CANDIDATE, -1), part)
    every = each.select(*kept, "_path", "_at", F.posexplode(parts).alias("_part", "_found"))
    near = F.concat("_at.before", F.array("_found.lead", "_at.after"))
    return every.where("_found.candidate IS NOT NULL").select(
        *kept,
        "_at.word",
        F.col("_part").alias("part"),
        "_found.candidate",
        F.array_remove(near, "").alias("neighbours"),
        F.col("_path").alias("path"),
    )


def measured(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` with the numbers that the forest looks at."""
    text = F.col("candidate")
    length = F.length(text).cast("double")
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / length
    longest_first = "|".join(sorted(dictionary, key=len, reverse=True)) or "$^"
    covered = length - F.length(F.regexp_replace(F.lower(text), longest_first, ""))
    return found.withColumns(
        {
            "length": length,
            "transitions": share(TRANSITION),
            "digits": share("[0-9]"),
            "upper": share("[A-Z]"),
            "variety": F.size(F.array_distinct(F.split(text, ""))) / F.least(length, F.lit(40.0)),
            "coverage": covered / length,
            "trial_path": F.coalesce(F.col("path").rlike(TRIAL_PATH).cast("double"), F.lit(0.0)),
        }
    )


def train(findings: DataFrame, dictionary: list[str], seed: int = 7) -> PipelineModel:
    """Fit the forest on labelled findings: ``text``, ``source`` and ``label`` (1: its candidates are secrets)."""
    stages = [
        HashingTF(inputCol="neighbours", outputCol="near", numFeatures=NEIGHBOUR_SLOTS, binary=True),
        VectorAssembler(inputCols=[*MEASURES, "near"], outputCol="features"),
        RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=seed),
    ]
    labelled = findings.select("text", "source", F.col("label").cast("double").alias("label"))
    # Every level of the trees reads the rows again; stored, they are found and measured once.
    rows = stored(measured(candidates(labelled), dictionary), "secret_findings")
    return Pipeline(stages=stages).fit(rows)


def scan(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Every candidate in ``docs`` with the forest's verdict.

    Columns: ``doc_id``, ``word``, ``part``, ``candidate``, ``probability`` and
    ``is_secret``.  ``findings`` are labelled texts (see ``train``).  Null and
    empty texts have no candidates; a null ``source`` is no path; repeated rows are
    judged alike; further columns are not looked at.
    """
    dictionary = common_words(docs)
    model = train(findings, dictionary)
    judged = model.transform(measured(candidates(docs.select("doc_id", "text", "source")), dictionary))
    probability = vector_to_array("probability")[1]
    return judged.select(
        "doc_id", "word", "part", "candidate", probability.alias("probability"), (probability >= 0.5).alias("is_secret")
    )
