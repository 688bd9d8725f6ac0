"""A classifier that tells person nouns from other nouns by their endings and gender."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wortwerk.operators.lexicon import definition_has_word, has_lemma, lemma

PERSON_WORDS = ("Person", "Mensch", "Frau")
ENDINGS = range(1, 7)  # letters


def noun_lemmas(lexicon: DataFrame, source: str) -> DataFrame:
    """(lemma, known, is_person, features) per distinct noun lemma.

    ``known`` marks lemmas that ``source`` lists. ``is_person`` says whether a definition names a person, null if the lemma
    has no definition. Features are the lemma's last letters, alone and with each gender its entries give.
    """
    person = F.lit(False)
    for word in PERSON_WORDS:
        person = person | definition_has_word(word)
    nouns = (lexicon.where((F.col("pos") == "NOUN") & has_lemma()).groupBy(lemma().alias("lemma"))
             .agg(F.max(F.col("source") == source).alias("known"), F.max(person).alias("is_person"), F.array_sort(F.collect_set("gender")).alias("genders")))
    endings = F.transform(F.array(*map(F.lit, ENDINGS)), lambda n: F.lower(F.right("lemma", n)))
    crossed = F.flatten(F.transform("genders", lambda g: F.transform(endings, lambda e: F.concat(g, F.lit(" "), e))))
    return nouns.select("lemma", F.coalesce("known", F.lit(False)).alias("known"), "is_person", F.concat(endings, crossed, "genders").alias("features"))


def fit_person_nouns(nouns: DataFrame, path: str) -> None:
    """Learn from the known lemmas with a definition and save the model at ``path``, replacing an earlier one."""
    labelled = nouns.where("known AND is_person IS NOT NULL").select("features", F.col("is_person").cast("double").alias("label"))
    steps = [HashingTF(inputCol="features", outputCol="counts", numFeatures=1 << 16, binary=True),
             LogisticRegression(featuresCol="counts", regParam=0.001, maxIter=50)]
    Pipeline(stages=steps).fit(labelled).write().overwrite().save(path)


def classify_nouns(nouns: DataFrame, path: str) -> DataFrame:
    """(lemma, is_person) by the model saved at ``path``."""
    return PipelineModel.load(path).transform(nouns.select("lemma", "features")).select("lemma", (F.col("prediction") == 1).alias("is_person"))
