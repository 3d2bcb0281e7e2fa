"""The stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string"


def made_text(rng: random.Random, syllables: list[str], words: int = 30) -> str:
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


def test_texts_in_no_known_language_go(spark):
    rng = random.Random(5)
    common, rare, foreign = "ka la mi to".split(), "str enz olp wem".split(), "kim tal omu ari".split()
    rows = [(i, made_text(rng, common), "common") for i in range(500)]
    rows += [(500 + i, made_text(rng, rare), "rare") for i in range(6)] + [(506, made_text(rng, common), "stray")]
    rows += [(None, made_text(rng, common), None), (1, made_text(rng, rare), None)]
    unknown = [(600 + i, made_text(rng, foreign), None) for i in range(20)]
    unknown += [(700, "qzx wvkp jjq xxzr", None), (701, "12 !", None), (None, "qzx wvkp", None), (2, "жук ходит", None)]
    docs = spark.createDataFrame(rows + unknown, DOCS)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows, key=str)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    rng = random.Random(6)
    a, b, c, d, e = (made_text(rng, "ka la mi to str enz olp wem".split(), 80) for _ in range(5))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (3, c), (3, d), (4, d), (0, d), (None, e), (9, e), (5, None), (5, "")]
    docs = spark.createDataFrame([(*r, "aa") for r in rows], DOCS).repartition(4)
    kept = [(r["doc_id"], r["text"] or "") for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (None, b), (3, c), (0, d), (9, e), (5, "")], key=str)


# Columns that a table may have of its own, named like what the stages add, in any case.
OWN = ["score", "lang_pred", "likeness", "Words", "hits", "items", "hit_words", "lines_removed", "size", "target",
       "source_size", "taken", "epoch", "_key", "_text", "_lines", "_id", "_left", "_source", "_range", "fingerprint", "with.dot"]


def write_benchmark(spark, folder):
    spark.createDataFrame([("b1", "one two three four five six seven eight nine ten eleven twelve thirteen")],
                          "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_own_columns_pass_all_stages(spark, scratch):
    rng = random.Random(9)
    write_benchmark(spark, scratch)
    rows = [(i, made_text(rng, "ka la mi to str enz".split()), "aa", "s") for i in range(40)]
    rows += [(40, " ".join(made_text(rng, "ka la mi to".split(), 100) for _ in range(300)), "aa", None)]
    own = ", ".join(f"`{c}` string" for c in OWN)
    docs = spark.createDataFrame([(*r, *(f"{c} {r[0]}" for c in OWN)) for r in rows],
                                 f"doc_id bigint, text string, lang string, source string, {own}")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        path = f"{scratch}/{name}"
        stage(spark, docs, scratch).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns + ["new_epoch"] * (name == "source mix")
        found = docs.collect()
        assert {r["doc_id"] for r in found} == set(range(41))
        assert all(r[c] == f"{c} {r['doc_id']}" for r in found for c in OWN)


def test_no_documents(spark, scratch):
    write_benchmark(spark, scratch)
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    mix = corpus_pipeline.run(spark, scratch)
    assert mix.columns == ["doc_id", "text", "lang", "source", "epoch"] and mix.collect() == []


def test_contaminated_documents_go(spark, scratch):
    write_benchmark(spark, scratch)
    item = "One two, three four five six seven eight nine ten eleven twelve THIRTEEN"
    rows = [(1, f"so {item} then"), (2, item[:-9]), (3, f"{item} {'more ' * 300}"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_contaminated(spark, docs, scratch).collect()} == {2, 3, 4, 5}
