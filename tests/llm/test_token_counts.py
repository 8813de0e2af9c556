import math
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from compsmith.llm.queries import VOCABULARY_FILE
from compsmith.llm.token_counts import UnigramVocabulary, count_tokens
from tests.llm.support import random_text, as_multiset


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def brute_force(text, scores):
    """Count the tokens in the best segmentation of the full text, without pre-tokenization or a trie."""
    text = f" {text}" if text else ""
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        candidates = [
            (best[start][0] + scores[text[start:end]], best[start][1] + 1)
            for start in range(end)
            if text[start:end] in scores
        ]
        if (last_char := text[end - 1]) not in scores:
            unknown_score = min(scores.values()) - 10
            candidates.append(
                (best[-1][0] + unknown_score, best[-1][1] + len(last_char.encode()))
            )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1][1]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("ab é", min_size=1, max_size=4), st.integers(-9, -1), min_size=1
    ),
    st.lists(st.none() | st.text("ab é語\n", max_size=25), min_size=1, max_size=10),
)
def test_trie_segmentation_matches_brute_force(scores, texts):
    counts = UnigramVocabulary(scores).count(pa.array(texts, pa.string()))
    assert list(counts) == [brute_force(text, scores) for text in texts]


def test_matches_hugging_face_unigram_tokenizer_on_edge_cases(frame, model_file):
    vocabulary = UnigramVocabulary.from_sentencepiece(model_file)
    min_score = min(vocabulary.scores.values())
    byte_tokens = [(f"<0x{byte:02X}>", min_score) for byte in range(256)]
    model = Unigram(
        [("<unk>", min_score), *byte_tokens, *vocabulary.scores.items()], 0, True
    )

    rng = random.Random(9)
    rows = [(n, random_text(rng, 50)) for n in range(30)] + [
        (40, None),
        (41, ""),
        (None, "two  spaces "),
    ]
    rows += [
        (42, "The 12 unbelievable\ttokenizers.\n𝔘🂡"),
        (43, random_text(rng, 50_000)),
        rows[0],
    ]
    rows.append((44, "".join(rng.choices("acgt", k=100_000))))
    expected = [(n, len(model.tokenize(f" {text}")) if text else 0) for n, text in rows]
    actual = (
        count_tokens(frame(rows), vocabulary).select("doc_id", "n_tokens").collect()
    )
    assert as_multiset(actual) == as_multiset(expected)


def test_token_counts_approximate_bpe_model(sample_dir, model_file):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].combine_chunks()
    bpe_token_ids = sentencepiece.SentencePieceProcessor(model_file=model_file).encode(
        texts.to_pylist()
    )
    unigram_token_count = (
        UnigramVocabulary.from_sentencepiece(model_file).count(texts).sum()
    )
    assert math.isclose(unigram_token_count, sum(map(len, bpe_token_ids)), rel_tol=0.05)


def test_unknown_character_is_one_token_without_byte_fallback():
    vocabulary = UnigramVocabulary({"▁a": -1.0, "a": -2.0}, byte_fallback=False)
    assert list(vocabulary.count(pa.array(["a語a"]))) == [3]
