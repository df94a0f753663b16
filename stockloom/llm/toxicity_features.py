"""Dense features for toxicity classification, computed one chunk of texts at a time."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockloom.llm.tasks import as_bytes, as_text

# Common insults in English, German, French and Spanish, used independently of the learned lexicon.
INSULTS = """
    asshole bastard bitch dumb fool idiot imbecile jerk loser moron scum stupid
    arschloch depp dummkopf trottel vollidiot
    abruti connard crétin imbécile salaud
    cabrón estúpido gilipollas idiota imbécil
""".split()

# Second-person pronouns and possessives in the same languages.
SECOND_PERSON = """
    you your youre yours yourself yourselves
    du dich dir dein deine euch
    tu toi vous votre
    tú usted ustedes vosotros
""".split()

# Digits and symbols that replace letters in obfuscated words.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

# Minimum weights for a learned term to count as possible, likely and certain abuse.
TIERS = (0.2, 0.45, 0.7)

_EDGE_PUNCTUATION = string.punctuation + "«»“”‘’„¡¿…"
_REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_STEM_LENGTH = 5
_PROXIMITY_WINDOW = 4


@dataclass(frozen=True)
class Lexicon:
    """Learned words and stems, with a row of weights for each variant of the lexicon."""

    terms: pa.Array
    weights: np.ndarray


class TokenizedTexts:
    """Tokenized texts, dictionary-encoded so that each distinct token is processed once."""

    def __init__(self, texts: pa.Array) -> None:
        decoded = pa.array(map(as_text, as_bytes(texts)), pa.large_string())
        # An empty text is split into one empty token, so every text has at least one.
        token_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(decoded))
        encoded = token_lists.flatten().dictionary_encode()
        self.starts = token_lists.offsets.to_numpy()[:-1]
        self.owners = pc.list_parent_indices(token_lists).to_numpy()
        self.codes = encoded.indices.to_numpy()
        self.spellings = encoded.dictionary

        normalized = pc.utf8_trim(pc.utf8_lower(self.spellings), _EDGE_PUNCTUATION)
        is_irregular = pc.or_(
            pc.invert(pc.utf8_is_alpha(normalized)),
            pc.match_substring_regex(normalized, _REPEATED_LETTER_PATTERN),
        )
        self.is_disguised = pc.and_(is_irregular, pc.utf8_is_lower(normalized))
        deobfuscated = pa.array(
            map(_deobfuscate, normalized.filter(self.is_disguised).tolist()),
            normalized.type,
        )
        self.terms = pc.replace_with_mask(normalized, self.is_disguised, deobfuscated)
        self.edge_marks = pc.subtract(
            pc.utf8_length(self.spellings), pc.utf8_length(normalized)
        )
        # Stems end in a hyphen so that they never collide with full terms.
        self.stems = pc.utf8_replace_slice(self.terms, _STEM_LENGTH, 2**31 - 1, "-")

    def each(self, vocab_values: pa.Array) -> np.ndarray:
        """Expand one value per distinct token into one value per token occurrence."""
        return vocab_values.to_numpy(zero_copy_only=False)[self.codes]

    def total(self, token_values: np.ndarray) -> np.ndarray:
        """Sum the per-token values within each text."""
        return np.add.reduceat(token_values, self.starts, dtype=np.float64)

    def distinct_terms(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the term and stem vocabulary, and index arrays of distinct (text, term) pairs."""
        encoded = pa.concat_arrays([self.terms, self.stems]).dictionary_encode()
        num_terms = len(encoded.dictionary)
        term_indices = encoded.indices.to_numpy().reshape(2, -1)[:, self.codes]
        pairs = np.sort((self.owners * num_terms + term_indices).ravel())
        return encoded.dictionary, *np.divmod(
            pairs[np.diff(pairs, prepend=-1) != 0], num_terms
        )


def _deobfuscate(word: str) -> str:
    letters = "".join(filter(str.isalpha, word.translate(_LEETSPEAK_TABLE)))
    return re.sub(r"(.)\1\1+", r"\1", letters)


def dense_features(
    texts: pa.Array, lexicon: Lexicon, variants: np.ndarray
) -> dict[str, np.ndarray]:
    """Return per-text features by name. `variants` selects each text's row of lexicon weights."""
    tokens = TokenizedTexts(texts)
    token_counts = tokens.total(np.ones(len(tokens.codes)))
    is_abusive = tokens.each(pc.is_in(tokens.terms, pa.array(INSULTS)))
    features = {"insult_count": tokens.total(is_abusive)}
    features["insult_density"] = features["insult_count"] / token_counts
    # Out-of-vocabulary terms get index -1, which selects the appended column of zeros.
    weight_table = np.pad(lexicon.weights, ((0, 0), (0, 1)))
    for kind, terms in (("word", tokens.terms), ("stem", tokens.stems)):
        term_indices = tokens.each(pc.index_in(terms, lexicon.terms).fill_null(-1))
        weights = weight_table[variants[tokens.owners], term_indices]
        is_abusive |= weights >= TIERS[1]
        features[f"top_{kind}_weight"] = np.maximum.reduceat(weights, tokens.starts)
        for tier, threshold in enumerate(TIERS):
            match_counts = tokens.total(weights >= threshold)
            features[f"{kind}_count_{tier}"] = match_counts
            features[f"{kind}_density_{tier}"] = match_counts / token_counts

    is_second_person = tokens.each(pc.is_in(tokens.terms, pa.array(SECOND_PERSON)))
    features["second_person_density"] = tokens.total(is_second_person) / token_counts
    features["aimed_abuse"] = tokens.total(
        _is_near_anchor(is_abusive, is_second_person, tokens.owners)
    )
    features["log_words"] = np.log(token_counts)
    style_signals = {
        "capitals_rate": pc.utf8_is_upper(tokens.spellings),
        "punctuation_rate": tokens.edge_marks,
        "exclamation_rate": pc.count_substring(tokens.spellings, "!"),
        "obfuscation_rate": tokens.is_disguised,
    }
    return features | {
        name: tokens.total(tokens.each(values)) / token_counts
        for name, values in style_signals.items()
    }


def _is_near_anchor(
    is_target: np.ndarray, is_anchor: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Flag target tokens within `_PROXIMITY_WINDOW` tokens of an anchor in the same text."""
    positions = np.arange(len(text_indices)) + text_indices * _PROXIMITY_WINDOW
    anchor_pos = positions[is_anchor]
    target_pos = positions[is_target]
    is_near = np.zeros(len(text_indices), bool)
    is_near[is_target] = np.searchsorted(
        anchor_pos, target_pos - _PROXIMITY_WINDOW
    ) < np.searchsorted(anchor_pos, target_pos + _PROXIMITY_WINDOW, "right")
    return is_near
