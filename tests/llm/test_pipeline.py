"""The whole way from raw documents to packed sequences, over made-up documents of each kind."""

import random

import corpus_pipeline


def test_pipeline_drops_what_each_stage_rejects_and_packs_the_rest(spark, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choices("bdfglmnprt", k=3) + rng.choices("aeiou", k=3)) for _ in range(2000)]

    def prose(n=40):
        return rng.choices(words, k=n)

    texts = {k: " ".join(prose()) for k in range(150)}
    labels = dict.fromkeys(texts, 0)
    for k in range(200, 260):  # "gloomweed" stands for an insult
        texts[k], labels[k] = " ".join([*prose(20), "gloomweed", *prose(20), "gloomweed"]), 1
    item = prose(12)
    texts |= {300: texts[7].replace(" ", "\n "), 301: texts[8].upper(), 302: " ".join(prose() + item + prose()), 303: None, 304: "",
              305: " ".join(prose(6000))}
    rows = [(k, t, "en", None, len(t or "")) for k, t in texts.items()]
    root = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(list(labels.items()), "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q1", " ".join(item))], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, root).collect()
    kept = {r.doc_id for r in pieces}
    assert kept - {7, 8, 300, 301, 303, 304} == set(range(150)) - {7, 8} | {305}
    assert len(kept & {7, 300}) == len(kept & {8, 301}) == len(kept & {303, 304}) == 1
    sequences = {}
    for r in pieces:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        placed.sort()
        assert [start for start, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))]
        assert sum(n for _, n in placed) <= 4096
