"""Plain Python reference implementations of the LLM operators."""

import os
import re
from collections import Counter
from functools import cache
from itertools import combinations

import tiktoken
import xxhash
from tokenizers import Tokenizer

from orderloom.llm.byte_bpe import SPLIT_PATTERN, read_ranks


def blank_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def ngrams(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def remove_duplicate_spans(texts, size):
    """Remove repeated n-grams, yielding each text's remaining words and removed word count."""
    tokenized = [blank_words(text) for text in texts]
    ngram_counts = Counter(
        ngram for words in tokenized for ngram in ngrams(words, size)
    )
    for words in tokenized:
        starts = (
            i for i, ngram in enumerate(ngrams(words, size)) if ngram_counts[ngram] > 1
        )
        removed = {pos for start in starts for pos in range(start, start + size)}
        yield [word for pos, word in enumerate(words) if pos not in removed], len(
            removed
        )


def benchmark_hits(text, items, size=13):
    """Return the word count, matched word count, and ids of the matching benchmark items."""
    words = plain_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        if ngram_size := min(len(plain_words(item)), size):
            item_ngrams = set(ngrams(plain_words(item), ngram_size))
            for start, ngram in enumerate(ngrams(words, ngram_size)):
                if ngram in item_ngrams:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids - {None})


def simhash(text, size=3):
    words = blank_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = ngrams(words, min(size, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return sum(1 << bit for bit in majority_bits)


def components(nodes, edges):
    """Map each node to its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def hamming_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def vocabulary_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(vocabulary_file(name))


def rank_encoder(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@cache
def published_ranks(name="byte_bpe_50k.tiktoken"):
    return read_ranks(vocabulary_file(name))
