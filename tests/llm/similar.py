"""Synthetic near-duplicate texts and a brute-force reference implementation for clustering them."""

from __future__ import annotations

from itertools import combinations

from tests.llm.corpus import ascii_lower, generate_words, split_on_whitespace


def shingles(text, shingle_size):
    words = split_on_whitespace(ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_near_duplicates(rows, shingle_size, threshold):
    doc_shingles = [
        (doc_id, shingles(text, shingle_size))
        for doc_id, text in rows
        if doc_id is not None
    ]
    clusters = {doc_id: {doc_id} for doc_id, _ in doc_shingles}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(doc_shingles, 2):
        if id_b not in clusters[id_a] and (overlap := len(shingles_a & shingles_b)):
            if overlap >= threshold * (len(shingles_a) + len(shingles_b) - overlap):
                merged = clusters[id_a] | clusters[id_b]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingle_set), min(clusters[i]), i == min(clusters[i]))
        for i, shingle_set in doc_shingles
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["", "the", *generate_words(rng, 2)])
    return words


def assign_doc_ids(rng, word_lists):
    doc_ids = rng.sample(range(-500, 5000), len(word_lists))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(doc_ids, word_lists)]


def generate_templated_pages(rng, num_pages, slots=12, values=30):
    """Generate 200-word pages that share a template and differ only in a few slot values."""
    template, pages = generate_words(rng, 200), []
    for _ in range(num_pages):
        pages.append(list(template))
        for slot in range(slots):
            pages[-1][8 + 16 * slot] = f"value{rng.randrange(values)}"
    return pages
