"""What the large jobs move between tasks and store on the way, seen in their plans and folders."""

import glob

from pyspark.sql.types import StructType

from docfold import schemas
from docfold.operators.cursor import rank_within
from docfold.plans import analysis, collaborators, documents, upkeep
from fixture_tables import write_catalog


def plan_of(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def exchanges(df) -> list[str]:
    return [line for line in plan_of(df) if "Exchange " in line and "BroadcastExchange" not in line]


def stored_rdds(spark) -> set[str]:
    folder = spark.sparkContext._jsc.sc().getCheckpointDir().get().removeprefix("file:")
    return set(glob.glob(f"{folder}/**/rdd-*", recursive=True))


def test_postings_move_documents_not_terms(spark, tmp_dir):
    postings = analysis.movies_text_postings(spark, write_catalog(spark, tmp_dir))
    assert len(exchanges(postings)) == 1 and "term" not in exchanges(postings)[0]


def test_corpus_postings_move_texts_not_terms(spark, tmp_dir):
    made_up = [(1, "Running ships run", None, None, None), (2, None, None, None, None)]
    postings = analysis.documents_text_postings(spark, write_catalog(spark, tmp_dir, documents=made_up))
    assert len(exchanges(postings)) == 1 and "term" not in exchanges(postings)[0]
    assert {(r.doc_id, r.term, r.tf, tuple(r.positions)) for r in postings.collect()} == {(1, "run", 2, (0, 2)), (1, "ship", 1, (1,))}


def test_words_of_rare_terms_stay_in_their_task(spark, monkeypatch):
    made_up = [("d1", "The ships of Running ships и море"), ("d2", "ships' quiet roads"), ("d3", "the и")]
    docs, titles = spark.createDataFrame(made_up, "id string, title string"), StructType([schemas.MOVIE["title"]])
    expected = {tuple(map(str, r)) for r in analysis.text_postings(docs, titles).collect()}
    monkeypatch.setattr(analysis, "FREQUENT_TERMS", 1)
    monkeypatch.setattr(analysis, "GROUPED_TOKENS", 5)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the rare terms were too many to broadcast
    try:
        postings = analysis.text_postings(docs, titles)
        assert not any("term" in line or "__t" in line for line in exchanges(postings))
        assert {tuple(map(str, r)) for r in postings.collect()} == expected and len(expected) == 6
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_tasks_follow_the_number_of_tokens(spark, monkeypatch):
    monkeypatch.setattr(analysis, "GROUPED_TOKENS", 10)
    values = spark.createDataFrame([(k, "quiet sea road") for k in range(40)], "doc_id int, text string")
    assert analysis.analyze_by_document(values).rdd.getNumPartitions() == 13


def test_film_children_are_gathered_once(spark):
    children = spark.createDataFrame([("f1", "actor", None, "p1"), ("f1", "actor", "Ann", "p2"), ("f1", "genre", "Noir", None)],
                                     "filmwork_id string, kind string, name string, pid string")
    films = documents.aggregate_movie_children(children)
    assert sum(line.count("partial_collect_list") for line in plan_of(films)) <= 1
    row = films.first()
    assert (row.genre_list, row.actor_names, [tuple(p) for p in row.actor_pairs]) == (["Noir"], ["Ann"], [(None, "p1"), ("Ann", "p2")])


def test_few_groups_are_ranked_without_moving_rows(spark):
    df = spark.createDataFrame([("a", 2), ("b", 1), ("a", 1)], "g string, k int")
    ranked = rank_within(df, ["g"], ["k"], few_groups=True)
    assert {tuple(r) for r in ranked.collect()} == {("a", 1, 1), ("a", 2, 2), ("b", 1, 1)}
    assert not any("SortMergeJoin" in line for line in plan_of(ranked))


def test_pairs_of_people_are_counted_by_number(spark, tmp_dir, monkeypatch):
    seen, count = [], collaborators.collaborators
    monkeypatch.setattr(collaborators, "collaborators", lambda credits: seen.append(credits.schema["person_id"].dataType) or count(credits))
    rows = collaborators.frequent_collaborators(spark, write_catalog(spark, tmp_dir)).collect()
    assert [t.typeName() for t in seen] == ["integer"]
    assert {tuple(r) for r in rows if r.person_id == "p1"} == {("p1", 1, "p2", "Bo Ray, Jr.", 1), ("p1", 2, "p3", "Cy Dunn", 1)}


def test_cascade_stores_tables_in_columns(spark, tmp_dir):
    root, before = write_catalog(spark, tmp_dir), stored_rdds(spark)
    upkeep.movies_cascade_sync(spark, root)
    assert stored_rdds(spark) <= before
