import random
from collections import Counter, defaultdict

from barkeep.llm.lines import drop_recurring_lines


def test_templates_with_fields_are_dropped(spark):
    # Made-up notices: one with a number field, one that varies in a word, one too rare, and lines of their own.
    rows = []
    for i in range(40):
        lines = [" ".join(f"own{chr(97 + (i * k) % 23)}{chr(97 + i % 19)}" for k in range(1, 9))]
        if i % 4 == 0:
            lines.append(f"Copyright 20{i:02d} by the authors")
        if i % 4 == 1:
            lines += ["", f"Share this page with your {'friends' if i % 8 == 1 else 'family'} and tell them more"]
        if i < 3:
            lines.append("Seen in three documents only, so it stays")
        rows.append((i, "\n".join(lines)))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    for row in drop_recurring_lines(docs).collect():
        lines = rows[row.doc_id][1].split("\n")
        kept = [line for line in lines if not line.startswith(("Copyright", "Share"))]
        assert row.kept_text == "\n".join(kept)
        assert (row.n_lines, row.n_dropped) == (sum(map(bool, lines)), len(lines) - len(kept))


def test_short_lines_with_a_common_beginning_stay(spark):
    # Made-up sentences of five words that differ in the last one only.
    rows = [(i, f"He went to the place{chr(97 + i)}\nHe came from the sea") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    assert {r.doc_id: r.kept_text for r in drop_recurring_lines(docs).collect()} == {i: text.split("\n")[0] for i, text in rows}


def test_several_templates_with_one_beginning(spark):
    # Made-up notices with made-up names; the two templates are equally frequent, and some names occur in both.
    rows = []
    for i in range(40):
        name = "".join(chr(97 + int(digit)) for digit in f"{i // 2 if i < 8 else i:03d}")
        rows.append((i, f"Posted by the editor {name} {'for our weekly readers' if i % 2 else 'in the news section'}\nown{name}"))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    assert {r.doc_id: r.kept_text for r in drop_recurring_lines(docs).collect()} == {i: text.split("\n")[1] for i, text in rows}


def test_very_long_lines(spark):
    # Made-up near copies of one line of 20,000 words, each with some words of its own.
    rows = [(i, " ".join(f"own{chr(97 + i)}" if k % 50 == 30 + i else f"w{'x' * (k % 7)}{chr(97 + k % 26)}" for k in range(20_000)))
            for i in range(6)]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert [(r.n_lines, r.n_dropped, r.kept_text) for r in found] == [(1, 1, "")] * 6


def tokens_of(line):
    return tuple("<*>" if any(c in "0123456789" for c in word) else word for word in line.split())


def plain_recurring(texts, least=5, alike=0.7):
    """Distinct lines that recur, from all their templates written out in full."""
    lines = {(i, tokens_of(line)) for i, text in texts.items() for line in text.split("\n")}
    leaves = defaultdict(set)
    for _, tokens in lines:
        leaves[len(tokens), tokens[:4]].add(tokens)
    templates = {}
    for leaf, kinds in leaves.items():
        votes = Counter(part for tokens in kinds for part in enumerate(tokens))
        for tokens in kinds:
            size = len(tokens)
            enough = [n for n in range(size + 1) if n >= alike * size and 2 * (n - 4) > size - 4]
            ranked = sorted((part for part in enumerate(tokens) if votes[part] > 1), key=lambda part: -votes[part])
            templates[tokens] = {tokens} | {(leaf, frozenset(ranked[:n])) for n in enough if n <= len(ranked)}
            if sum(2 * votes[part] > len(kinds) for part in enumerate(tokens)) in enough:
                templates[tokens].add(leaf)
    documents = defaultdict(set)
    for i, tokens in lines:
        for template in templates[tokens]:
            documents[template].add(i)
    return {tokens for tokens, own in templates.items() if any(len(documents[template]) >= least for template in own)}


def test_matches_writing_all_templates_out(spark):
    # Made-up lines over few words, so that leaves hold several near templates and some lines stay rare.
    rng = random.Random(8)
    ends = ["for all our weekly readers", "in the local news section", "and then some more words"]
    texts = {i: "\n".join(rng.choice([
        f"See the new page {rng.choice('abcdefghijklmnop')} {rng.choice(ends)}",
        f"{rng.choice('abcdef')} line {rng.randrange(50)} with {rng.choice('ghijk')} {rng.choice('lmnop')} end",
        " ".join(rng.choices("xyz", k=rng.randint(1, 6)))]) for _ in range(3)) for i in range(60)}
    recurring = plain_recurring(texts)
    every = {tokens_of(line) for text in texts.values() for line in text.split("\n")}
    assert 20 < len(recurring) < len(every) - 20
    for row in drop_recurring_lines(spark.createDataFrame(list(texts.items()), "doc_id int, text string")).collect():
        assert row.kept_text == "\n".join(line for line in texts[row.doc_id].split("\n") if tokens_of(line) not in recurring)


def test_odd_and_empty_tables(odd, nothing):
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    rows = drop_recurring_lines(odd).collect()
    assert len(rows) == odd.count()
    assert all(row.kept_text == texts[row.doc_id] for row in rows if not row.n_dropped)
    assert drop_recurring_lines(nothing).count() == 0
