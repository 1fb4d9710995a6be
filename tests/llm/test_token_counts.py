import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barkeep.llm.token_counts import count_tokens, word_counter

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(VOCABULARY)
ODD = list("abTsS' \n\t\x1c\x85\xa0éΣσİIßẞ漢1٣½☃😀<|>#") + ["é", "<|endoftext|>", "<|startoftext|>", "'ll", "ᅡ", "ᄒ"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(ODD), max_size=15).map("".join))
def test_counts_match_the_library(text):
    assert word_counter(VOCABULARY).count(text) == len(LIBRARY.encode(text, add_special_tokens=False).ids)


def test_every_document_is_counted(odd, nothing):
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    rows = count_tokens(odd, VOCABULARY, limit=100).collect()
    assert len(rows) == odd.count()
    for row in rows:
        n = len(LIBRARY.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(texts[row.doc_id].encode()), n, n > 100)
    assert count_tokens(nothing, VOCABULARY).count() == 0
