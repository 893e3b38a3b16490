"""Languages of held-out texts, and texts that have none."""

import os

from pyspark.sql import functions as F

from hexfire.llm.language import fit, language_of
from hexfire.llm.queries import document_languages

# Short made-up texts in two pairs of related languages
TEXTS = {
    "en": ["the cat and the dog were in the house", "they think that this is the right thing", "where is the other one with the hat"],
    "de": ["der hund und die katze sind nicht im haus", "ich denke dass das nicht richtig ist", "wo ist der andere mit dem hut und schal"],
    "es": ["el perro y los gatos están en la casa", "creo que esto no es lo que queremos", "dónde está la otra con el sombrero"],
    "fr": ["le chien et les chats sont dans la maison", "je pense que ce n'est pas ce que nous voulons", "où est l'autre avec le chapeau"],
}


def test_small_texts_and_rows_without_language(spark):
    rows = [(k, t, lang, "x") for k, (lang, t) in enumerate((lang, t) for lang, texts in TEXTS.items() for t in texts)]
    odd = [(90, None, "en", "x"), (91, "", "en", None), (92, "123 - 456 |", None, "x"), (None, "η γάτα", None, "x"), (93, "the thing", None, "x"), (93, "the thing", None, "x"), (94, "the house " * 40_000, None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    model = fit(docs)
    assert sorted(len(f) for f in model.families) == [2, 2]
    got = docs.select("doc_id", "lang", language_of(F.col("text"), model).alias("found")).collect()
    assert all(r.found.lang == r.lang and 0 < r.found.score <= 1 for r in got if r.doc_id is not None and r.doc_id < 90)
    rest = {r.doc_id: r.found.lang for r in got if r.doc_id is None or r.doc_id >= 90}
    assert rest.pop(None) in TEXTS
    assert rest == {90: "und", 91: "und", 92: "und", 93: "en", 94: "en"}

    nothing = fit(docs.limit(0))
    assert {r.found.lang for r in docs.select(language_of(F.col("text"), nothing).alias("found")).collect()} == {"und"}
    assert docs.limit(0).select(language_of(F.col("text"), model)).count() == 0


def test_held_out_documents_get_their_language(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    rows = document_languages(spark, folder).join(labels, "doc_id").where("held_out AND lang IS NOT NULL AND lang_pred <> 'und'").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
