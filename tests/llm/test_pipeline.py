import corpus_pipeline


def test_every_stage_keeps_the_columns_and_clean_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, data_dir), "stage")
        assert docs.columns == columns, name
        left = docs.count()
        assert 0.7 * before < left <= before, name
        before = left
    pieces = corpus_pipeline.packed_sequences(spark, docs, data_dir)
    assert pieces.select("document").distinct().count() == before


COLUMNS = "doc_id long, text string, n_chars long, lang string, source string, words long, row string, fingerprint string"


def kept_texts(stage, spark, rows, data_dir):
    """A stage's rows as (doc_id, text); columns beside these must stay as they were."""
    docs = spark.createDataFrame([(i, t, None if t is None else len(t), lang, None, 7, f"row {i}", None) for i, t, lang in rows], COLUMNS)
    found = stage(spark, docs, data_dir)
    assert found.columns == docs.columns
    out = found.collect()
    assert all((r["words"], r["row"], r["fingerprint"]) == (7, f"row {r['doc_id']}", None) for r in out)
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in out)
    return sorted(((r["doc_id"], r["text"]) for r in out), key=str)


def test_language_stage_drops_texts_without_letters(spark, data_dir):
    """Made-up texts of two languages."""
    english = [(i, f"the weather is fine and the people of town {i} walk along the river", "en") for i in range(40)]
    german = [(100 + i, f"das Wetter ist schön und die Leute der Stadt {i} gehen am Fluss entlang", "de") for i in range(40)]
    clean = [*english, *german, english[0], (300, "the people walk along the river and the weather is fine", None)]
    odd = [(200, None, "en"), (201, "", "en"), (202, " 12 345 \n", None)]
    found = kept_texts(corpus_pipeline.known_languages, spark, clean + odd, data_dir)
    assert found == sorted(((i, t) for i, t, _ in clean), key=str)


def test_line_stage_cuts_shared_lines(spark, data_dir):
    shared = [(i, f"Subscribe now\nstory number {i}", "en") for i in range(12)]
    emptied = [(20, "subscribe NOW ", "en")]
    alone = [(30, "one line\nanother", None), (30, "one line\nanother", None)]
    found = kept_texts(corpus_pipeline.without_shared_lines, spark, shared + emptied + alone, data_dir)
    assert found == sorted([(i, f"story number {i}") for i in range(12)] + [(30, "one line\nanother")] * 2, key=str)


def test_near_duplicate_stage_keeps_one_of_each_group(spark, data_dir):
    texts = [" ".join(f"w{(i * 977 + j * j * 31) % 5003}" for j in range(80)) for i in range(5)]
    rows = [(10 * i + copy, text, "en") for i, text in enumerate(texts) for copy in range(1 + i)]
    found = kept_texts(corpus_pipeline.without_near_duplicates, spark, rows, data_dir)
    assert sorted(t for _, t in found) == sorted(texts)


def test_benchmark_stage_drops_leaks_alone(spark, data_dir):
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").where("size(split(text, ' ')) > 12").limit(3).collect()
    leaks = [(i, f"as seen in a forum: {r['text']} and so on", "en") for i, r in enumerate(items)]
    clean = [(50, None, None), (51, "", None), (52, "a walk by the lake", "en"), (52, "a walk by the lake", "en")]
    found = kept_texts(corpus_pipeline.without_benchmark_leaks, spark, leaks + clean, data_dir)
    assert len(items) == 3 and found == sorted(((i, t) for i, t, _ in clean), key=str)


def test_packing_stage_holds_every_document(spark, data_dir):
    rows = [(1, "a short text"), (1, "a short text"), (2, None), (3, ""), (4, "long " * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = corpus_pipeline.packed_sequences(spark, docs, data_dir)
    assert sorted(r["document"] for r in pieces.where("start = 0").collect()) == [1, 1, 2, 3, 4]
    lengths = pieces.groupBy("document").agg({"length": "sum", "document_tokens": "max"}).where("document > 1")
    assert all(r["sum(length)"] == r["max(document_tokens)"] for r in lengths.collect())


def test_stages_on_an_empty_table(spark, data_dir):
    docs = spark.createDataFrame([], COLUMNS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir).count() == 0, name
