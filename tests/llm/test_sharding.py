import zlib
from collections import defaultdict

from barkeep.llm.sharding import assign_shards, deal_cells


def test_counts_slots_and_sizes(odd, nothing):
    rows = assign_shards(odd, 7).collect()
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row.slot)
    assert len(rows) == odd.count()
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    texts = {r.doc_id: (r.text or "").encode() for r in odd.collect()}
    assert all((r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in rows)
    assert assign_shards(nothing).count() == 0


def test_one_more_shard_moves_few_rows():
    counts = {cell: 3 for cell in range(0, 16384, 4)}

    def places(shards):
        return {(r["cell"], rank): r["shard"] for r in deal_cells(counts, shards) for rank in range(r["low"], r["high"])}

    before, after = places(16), places(17)
    assert len(before) == sum(counts.values())
    assert sum(before[key] != after[key] for key in before) < 0.25 * len(before)


def test_one_full_cell_spills_clockwise():
    ranges = deal_cells({5: 100}, 4)
    assert sorted(r["high"] - r["low"] for r in ranges) == [25] * 4
    assert sorted(r["low"] for r in ranges) == [0, 25, 50, 75]
