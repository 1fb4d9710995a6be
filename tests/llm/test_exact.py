import os
from collections import defaultdict

import duckdb

from barkeep.llm.exact import EXACT_COPIES_SQL, copy_groups, drop_copies, exact_copies


def test_matches_reference_sql(spark):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
        duckdb.sql(f"CREATE OR REPLACE VIEW documents AS FROM '{folder}/documents.parquet'")
        want = sorted(duckdb.sql(EXACT_COPIES_SQL).fetchall())
        columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        assert sorted(map(tuple, exact_copies(spark, folder).select(columns).collect())) == want


def test_heavy_groups_and_the_rest_agree(documents, corpus):
    groups = defaultdict(list)
    for doc_id, text, *_ in corpus:
        text = text or ""
        edges = (text[:1].isspace(), text[-1:].isspace())
        groups[(tuple(text.encode().split()), edges if text.split() else bool(text))].append(doc_id)
    want = {i: (min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids}
    for tracked in (1, 4096):  # one heavy text, or all repeated ones
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in copy_groups(documents, tracked=tracked).collect()}
        assert got == want
        left = drop_copies(documents, tracked=tracked)
        assert left.columns == documents.columns
        assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, x in want.items() if x[2])


def test_repeated_rows_leave_one(odd, nothing):
    kept = [r.doc_id for r in copy_groups(odd).where("kept").collect()]
    assert len(kept) == len(set(kept)) and None in kept
    assert sorted(map(str, kept)) == sorted(str(r.doc_id) for r in drop_copies(odd).collect())
    assert copy_groups(nothing).count() == drop_copies(nothing).count() == 0
