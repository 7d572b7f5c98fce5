"""Secrets in texts: candidates by shape and place, false positives removed by a random forest.

Words are cut at quotes, brackets, commas, ``&`` and ``=``.  A part is a
candidate when it is long and has a digit, or when it is assigned to a name
such as password or token; then it may be short or all letters.  A random
forest, trained on labelled findings, judges candidates by length, character
transitions, dictionary coverage, the path of the text and the neighbouring
words.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelab.llm.columns import bound, words_of

# Length of a candidate that has a digit, and of one that is assigned to a telling name.
MIN_LENGTH = 12
MIN_ASSIGNED_LENGTH = 4
# Characters of the words around a candidate that are looked at.
CONTEXT = 60

# Stands before values that a text assigns to a telling name: password=..., "api_key": "...", --token ...
MARK = "\u0001"
_NAME = r"(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|key|credentials?)[\w.-]{0,20}"
_ASSIGNMENT = (
    rf"(?i)({_NAME}[\"'`\]]{{0,2}}[\x20\t]{{0,3}}(?:=>|:=|=|:)[\x20\t]{{0,3}}[\"'`]?"
    rf"|(?<![^\s])--?[a-z-]{{0,20}}{_NAME}[\x20\t]{{1,3}})(?=[^\s\"'`=])"
)
_CLOSING = r"\"'`,;{}()\[\]<>&|"
# Between parts of a word: after cutting characters, after a name's colon, and before a mark.
_CUT = rf"(?<=[{_CLOSING}=])(?![{_CLOSING}=:{MARK}])|(?<=[A-Za-z_]:)(?![/{_CLOSING}:{MARK}])|(?={MARK})"

# The most frequent pairs of neighbouring letters in English words.
LETTER_PAIRS = (
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic "
    "ne ea ra ce li ch ll be ma si om ur"
).split()

# Words that readable identifiers, file names and placeholders are made of.
DICTIONARY = (
    "access account address admin alpha api app article auth backup base beta bin blog book build cache card class "
    "client code com commit config contact content core count css data date default demo dev doc docs document "
    "domain draft edit email end error example file final first font form full get group guide hash header help "
    "home host html http https icon image img index info input item java json key label last layout lib line link "
    "list live local log login mail main map master menu meta mobile model module month name net new news node note "
    "number object order org output page param part password path photo plugin post preview price print private "
    "product profile project public query read release report request response result review root sample save "
    "schema script search secret section select server service session set shop site size sort source start state "
    "static status store string style system table tag team temp template test text theme thumb time title token "
    "tool topic track type update upload url user value version video view web week widget window word work www year"
).split()

FEATURES = (
    "length", "digit_share", "upper_share", "letter_to_digit", "digit_to_letter", "case_changes", "symbol_changes",
    "common_pairs", "distinct_share", "vowel_share", "dictionary_share",
    "is_hex", "is_number", "has_at_sign", "secret_word_near", "digest_word_near", "assigned", "sample_path",
)


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """One row per candidate: id_col, word_no (from 0), value, before, after and path.

    A word can hold several candidates.  ``value`` is one without quotes and
    closing marks; ``before`` holds the two words in front and the part of the
    same word in front, ``after`` the next word, each up to ``CONTEXT``
    characters.  A quoted value with blanks counts up to its first blank.
    Null and empty texts have no candidates.
    """

    def near(words: Column) -> Column:
        found = F.filter(
            F.transform(
                words, lambda w, i: F.when(w.contains(MARK) | ((F.length(w) >= MIN_LENGTH) & w.rlike("[0-9]")), i)
            ),
            lambda i: i.isNotNull(),
        )
        return F.transform(
            found,
            lambda i: F.struct(
                i.alias("word_no"),
                F.get(words, i).alias("word"),
                F.concat_ws(
                    " ", F.right(F.get(words, i - 2), F.lit(CONTEXT)), F.right(F.get(words, i - 1), F.lit(CONTEXT))
                ).alias("before"),
                F.coalesce(F.left(F.get(words, i + 1), F.lit(CONTEXT)), F.lit("")).alias("after"),
            ),
        )

    def parts(cut: Column) -> Column:
        return F.transform(
            cut,
            lambda part, i: F.struct(
                part.alias("part"),
                F.right(F.get(cut, i - 1), F.lit(CONTEXT)).alias("front"),
                (i == F.size(cut) - 1).alias("is_last"),
            ),
        )

    path = F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")
    # a mark that the text itself holds is another control character from here on
    marked = F.regexp_replace(F.translate(F.col(text_col), MARK, "\u0002"), _ASSIGNMENT, f"$1{MARK}")
    rows = docs.select(F.col(id_col), path.alias("path"), F.explode(bound(words_of(marked), near)).alias("c"))
    rows = rows.select(
        id_col, "path", "c.word_no", "c.before", "c.after", F.explode(bound(F.split("c.word", _CUT, -1), parts)).alias("p")
    )
    value = F.regexp_replace("p.part", rf"^[{MARK}{_CLOSING}]+|[{_CLOSING}:.!?]+$", "")
    is_name = ~F.col("p.is_last") & F.col("p.part").rlike("[=:][\"'`]?$")
    long_enough = (F.length("value") >= MIN_LENGTH) & F.col("value").rlike("[0-9]")
    return (
        rows.where(~is_name)
        .select(
            id_col, "word_no", value.alias("value"),
            F.translate(F.concat_ws(" ", "before", "p.front"), MARK, "").alias("before"),
            F.translate("after", MARK, "").alias("after"), "path", F.col("p.part").startswith(MARK).alias("assigned"),
        )
        .where(long_enough | (F.col("assigned") & (F.length("value") >= MIN_ASSIGNED_LENGTH)))
        .drop("assigned")
    )


def add_features(findings: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` of findings (value, before, after, path), all double; nulls count as empty."""
    value, before, after, path = (F.coalesce(F.col(c), F.lit("")) for c in ("value", "before", "after", "path"))
    size = F.greatest(F.length(value), F.lit(1))

    def share(pattern: str) -> Column:
        return (F.length(value) - F.length(F.regexp_replace(value, pattern, ""))) / size

    def places(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / size

    known = F.array(*[F.lit(w) for w in DICTIONARY])
    runs = F.filter(F.regexp_extract_all(F.lower(value), F.lit("[a-z]{3,}"), 0), lambda w: F.array_contains(known, w))
    around = F.lower(F.concat_ws(" ", before, after))
    columns = {
        "length": F.length(value),
        "digit_share": share("[0-9]"),
        "upper_share": share("[A-Z]"),
        "letter_to_digit": places("(?<=[A-Za-z])(?=[0-9])"),
        "digit_to_letter": places("(?<=[0-9])(?=[A-Za-z])"),
        "case_changes": places("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        "symbol_changes": places("(?<=[A-Za-z0-9])(?=[^A-Za-z0-9])|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])"),
        "common_pairs": places(f"(?i)(?={'|'.join(LETTER_PAIRS)})"),
        "distinct_share": F.size(F.array_distinct(F.split(value, ""))) / size,
        "vowel_share": share("[aeiouAEIOU]"),
        "dictionary_share": F.length(F.array_join(runs, "")) / size,
        "is_hex": value.rlike("^[0-9a-f]+$"),
        "is_number": value.rlike(r"^[0-9.,:/+-]+$"),
        "has_at_sign": value.contains("@") | value.contains("://"),
        "secret_word_near": around.rlike("pass|pwd|secret|token|key|credential|auth|bearer"),
        "digest_word_near": around.rlike("commit|sha|md5|digest|checksum|hash|uuid|revision|etag"),
        "assigned": before.rlike(r"[=:]\s*$"),
        "sample_path": F.lower(path).rlike("test|example|sample|fixture|mock|demo"),
    }
    return findings.withColumns({name: columns[name].cast("double") for name in FEATURES})


def train_filter(findings: DataFrame, seed: int = 11) -> PipelineModel:
    """Fit the forest on labelled findings: value, before, after, path and is_secret (0/1 or boolean)."""
    rows = add_features(findings).select(*FEATURES, F.col("is_secret").cast("double").alias("is_secret")).dropna()
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(
        labelCol="is_secret", featuresCol="features", numTrees=30, maxDepth=8, seed=seed, probabilityCol="_chance"
    )
    return Pipeline(stages=[assembler, forest]).fit(rows)


def scan_secrets(
    docs: DataFrame,
    model: PipelineModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Findings the forest takes for secrets: id_col, word_no, value and probability; a word can hold several."""
    judged = model.transform(add_features(find_candidates(docs, id_col, text_col, path_col)))
    chance = vector_to_array("_chance")[1]
    return judged.select(id_col, "word_no", "value", chance.alias("probability")).where(
        F.col("probability") >= min_probability
    )
