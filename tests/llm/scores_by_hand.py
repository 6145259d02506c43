"""Loop-based reference implementations of the quality and toxicity scores for a single text."""

import math
import string
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import xxhash

from stayrank.llm import quality, toxicity
from tests.llm.corpus import split_words


def logistic(value):
    return 1 / (1 + np.exp(-value))


def quality_by_hand(model, text):
    words, lines = split_words(text), text.split("\n")
    n_words = max(len(words), 1)
    nonblank_lines = [line for line in lines if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for offset in range(5)
    }
    statistics = [
        math.log2(n_words) / 16,
        math.log2(1 + n_words / len(lines)) / 12,
        sum(map(len, words)) / n_words / 16,
        sum(map(text.count, "#*$%&|<>")) / n_words,
        (len(nonblank_lines) - len(set(nonblank_lines))) / len(lines),
        len(repeated_positions) / n_words,
        len(set(words)) / n_words,
        sum(left == right for left, right in pairwise(words)) / n_words,
        *(
            sum(map(predicate, words)) / n_words
            for predicate in (str.isupper, str.isalpha, str.isnumeric)
        ),
    ]
    features = [
        (
            xxhash.xxh3_64_intdigest(word.encode()) % quality.WORD_SLOTS,
            math.sqrt(count / n_words),
        )
        for word, count in Counter(words).items()
    ]
    for index, value in enumerate(statistics):
        base_slot = quality.WORD_SLOTS + quality.METADATA_SLOTS + 9 * index
        features += [
            (base_slot, min(value, 1)),
            (base_slot + 1 + min(int(8 * value), 7), len(statistics) ** -0.5),
        ]
    linear = sum(float(model.weights[slot]) * value for slot, value in features)
    vectors = [model.factors[:, slot].astype(float) * value for slot, value in features]
    return logistic(
        model.bias
        + linear
        + sum(left @ right for left, right in combinations(vectors, 2))
    )


def toxicity_by_hand(model, text):
    inputs = [
        _embed(model, word.strip(string.punctuation)) for word in split_words(text)
    ]
    last_start = max(len(inputs) - toxicity.WINDOW_WORDS, 0)
    starts = (
        [*range(0, last_start, toxicity.WINDOW_STRIDE), last_start] if inputs else []
    )
    logits = [
        _score_window(
            model.network.parameters, inputs[start : start + toxicity.WINDOW_WORDS]
        )
        for start in starts
    ]
    return logistic(max(logits) + model.prior_logit) if logits else 0.0


def _embed(model, word):
    word = "".join(char.lower()[0] for char in word)
    padded = f" {word}".ljust(len(word) + 9)
    ngram_embedding = np.zeros(toxicity.EMBEDDING_SIZE)
    for ngram in (
        padded[start : start + size]
        for start in range(len(word) + 1)
        for size in toxicity.GRAM_SIZES
    ):
        hashed = 0
        for char in ngram:
            hashed = (hashed + ord(char)) * 0x9E3779B97F4A7C15 % 2**64
            hashed ^= hashed >> 29
        ngram_embedding += model.grams.vectors[
            model.grams.rows[hashed % toxicity.SLOTS]
        ]
    word_embedding = model.words.vectors[
        model.words.rows[xxhash.xxh3_64_intdigest(word.encode()) % toxicity.SLOTS]
    ]
    return np.concatenate([word_embedding, ngram_embedding])


def _score_window(weights, window):
    states = np.hstack(
        [
            _compute_hidden_states(weights, 0, window),
            _compute_hidden_states(weights, 1, window[::-1])[::-1],
        ]
    )
    attention = np.exp(states @ weights["attention"])
    return (
        attention @ states @ weights["output"] / attention.sum()
        + weights["output_bias"][0]
    )


def _compute_hidden_states(weights, direction, inputs):
    states = [np.zeros(toxicity.HIDDEN_SIZE)]
    for vector in inputs:
        input_proj = np.split(
            weights["input"][direction] @ vector
            + weights["gate_bias"][direction, :, 0],
            3,
        )
        hidden_proj = np.split(weights["hidden"][direction] @ states[-1], 3)
        reset = logistic(input_proj[0] + hidden_proj[0])
        update = logistic(input_proj[1] + hidden_proj[1])
        states.append(
            (1 - update) * states[-1]
            + update * np.tanh(input_proj[2] + reset * hidden_proj[2])
        )
    return states[1:]
