from collections import Counter

from barkeep.llm.similar import components, drop_similar, similarity_classes


def plain_classes(rows):
    """Compare every two documents."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or {tuple(words)}
    root, links = {i: i for i in sets}, Counter()
    for i in sets:
        for j in sets:
            if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links.update((i, j))
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {i: (root[i], links[i]) for i in sets}


def test_classes_and_links_match_comparing_all(documents, corpus):
    want = plain_classes(corpus)
    got = {r.doc_id: (r.class_id, r.n_links) for r in similarity_classes(documents).collect()}
    assert got == want
    left = drop_similar(documents)
    assert left.columns == documents.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, (first, _) in want.items() if i == first)


def test_blocks_of_large_buckets_lose_no_link(spark, documents, corpus, monkeypatch):
    from barkeep.llm import similar
    monkeypatch.setattr(similar.link_sets, "__defaults__", (0.8, 4, similar.LARGE))
    got = {r.doc_id: (r.class_id, r.n_links) for r in similarity_classes(documents).collect()}
    assert got == plain_classes(corpus)


def test_texts_that_share_a_passage_are_not_all_compared(spark, monkeypatch):
    # Made-up texts: all have a passage in common, and every tenth is a near copy of the one before.
    from barkeep.llm import similar
    from barkeep.llm.corpus import saved
    passage = " ".join(f"q{k}" for k in range(120))
    rows = []
    for i in range(400):
        own = [f"w{i - (i % 10 == 9)}x{k}" for k in range(240)]
        rows.append((i, " ".join([*own[:100], passage, *own[100:], *(["changed"] if i % 10 == 9 else [])])))
    sizes = []

    def split(met, *others):
        left = saved(split_whole(met, *others), "test-buckets")
        sizes.extend(table.agg({"size": "max"}).first()[0] for table in (met, left))
        return left

    split_whole = similar.split_large_buckets
    monkeypatch.setattr(similar, "split_large_buckets", split)
    monkeypatch.setattr(similar.link_sets, "__defaults__", (0.8, 512, 40))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in similarity_classes(docs).collect()}
    assert got == plain_classes(rows)
    assert sizes[0] == 400 and sizes[1] <= 40


def test_splitting_large_buckets_reads_the_texts_once(spark, monkeypatch):
    # Made-up texts: all have a passage in common and nothing else.
    from barkeep.llm import similar
    passage = " ".join(f"q{k}" for k in range(120))
    rows = [(i, " ".join([passage, *[f"w{i}x{k}" for k in range(240)]])) for i in range(60)]
    reads, read_texts = [], similar._set_tokens
    monkeypatch.setattr(similar, "_set_tokens", lambda *given: reads.append(1) or read_texts(*given))
    monkeypatch.setattr(similar.link_sets, "__defaults__", (0.8, 512, 10))
    got = similarity_classes(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(i, 0) for i in range(60)}
    assert len(reads) == 1


def test_large_buckets_of_near_copies_stay_whole(documents, corpus, monkeypatch):
    from barkeep.llm import similar
    monkeypatch.setattr(similar.link_sets, "__defaults__", (0.8, 512, 3))
    got = {r.doc_id: (r.class_id, r.n_links) for r in similarity_classes(documents).collect()}
    assert got == plain_classes(corpus)


def test_odd_and_empty_tables(odd, nothing):
    assert similarity_classes(odd).count() == odd.count()
    assert similarity_classes(nothing).count() == drop_similar(nothing).count() == 0


def test_no_text_vanishes_without_a_similar_one_left(spark):
    # Made-up texts: two different ones share an id, and one of these is a near copy of another document.
    first, other = " ".join(f"a{i}" for i in range(100)), " ".join(f"b{i}" for i in range(100))
    rows = [(1, first, "x"), (2, first + " more", "x"), (2, other, "x"), (None, other + " more", "x"), (None, "alone", "x")]
    left = drop_similar(spark.createDataFrame(rows, "doc_id int, text string, _id string"))
    assert sorted(r.text for r in left.collect()) == sorted([first, other, "alone"])


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (102, 101)]
    found = components(spark.createDataFrame(chain, "a int, b int"))
    assert {(r["node"], r["class"]) for r in found.collect()} == (
        {(i, 0) for i in range(41)} | {(i, 100) for i in (100, 101, 102)})
