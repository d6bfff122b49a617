"""Labeling functions: cheap, noisy heuristics that each label a text as toxic or clean, or abstain."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscore.llm.terms import TokenizedTexts

# Common abusive words by category and language. A trailing asterisk marks a prefix match.
LEXICONS = {
    "insults": "idiot* moron* imbecil* cretin* loser losers dumbass jerk jerks fool fools clown",
    "belittling": "stupid dumb pathetic worthless useless brainless ignorant incompetent",
    "disgust": "disgusting scum scumbag* trash garbage filth filthy vermin vile repulsive",
    "profanity": "fuck* shit shitty bullshit bitch* asshole* bastard* wanker* dickhead",
    "german": "arschloch dummkopf trottel abschaum vollidiot schwachkopf versager mistkerl",
    "french": "connard* connasse salaud* abruti* crétin* ordure enfoiré* imbécile",
    "spanish": "imbécil estúpid* gilipollas cabrón pendejo* mierda basura asqueroso",
}

# Regular expressions (RE2 syntax) for phrases that suggest toxic or clean text.
TOXIC_PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|loser|stupid)",
    "threat": r"(?i)\b(?:i(?:'ll| will)|gonna|going to) (?:kill|hurt|beat|destroy) you\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|kill yourself|drop dead|i hate you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|id[1!]ot)",
    "shouting": r"[A-Z]{4,}[ !]+[A-Z]{4,}!!",
}
CLEAN_PATTERNS = {
    "courtesy": r"(?i)\b(?:thank you|thanks|please|kind regards|danke|merci|gracias)\b",
    "formal": r"(?i)\b(?:licensed under|copyright|all rights reserved|et al\.)",
}

# The learned lexicon is split round-robin into this many labeling functions, whose accuracies are
# estimated separately.
NUM_LEARNED_LABELING_FUNCTIONS = 4

# Thresholds on the fraction of abusive words: dense at or above the high one, incidental below the low one.
HIGH_DENSITY_THRESHOLD = 0.01
LOW_DENSITY_THRESHOLD = 0.002


class LabelingFunctions:
    """The built-in labeling functions, plus those based on `learned_terms` from labelled examples.

    Attributes:
        polarities: Maps each labeling function's name to 1 if it votes toxic or -1 if it votes clean.
    """

    def __init__(self, learned_terms: Sequence[str] = ()) -> None:
        lexicons = {name: words.split() for name, words in LEXICONS.items()}
        lexicons |= {
            f"learned_{i}": learned_terms[i::NUM_LEARNED_LABELING_FUNCTIONS]
            for i in range(NUM_LEARNED_LABELING_FUNCTIONS)
        }
        self._vocabulary = sorted(
            {term for terms in lexicons.values() for term in terms}
        )
        self._members = [
            np.isin(self._vocabulary, list(terms)) for terms in lexicons.values()
        ]
        toxic_names = [*lexicons, *TOXIC_PATTERNS, "repeated_abuse", "dense_abuse"]
        clean_names = [*CLEAN_PATTERNS, "no_abuse", "incidental_abuse"]
        self.polarities = dict.fromkeys(toxic_names, 1) | dict.fromkeys(clean_names, -1)

    def vote(
        self, texts: pa.Array, tokenized: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a Boolean vote matrix (columns in `polarities` order) and each text's abusive word count."""
        positions, term_indices = tokenized.matches(self._vocabulary)
        text_indices = tokenized.text_of(positions)
        word_counts = np.diff(tokenized.offsets)
        abusive_counts = np.bincount(
            tokenized.text_of(np.unique(positions)), minlength=len(texts)
        )

        def match_patterns(patterns: dict[str, str]) -> list[np.ndarray]:
            masks = (
                pc.match_substring_regex(texts, pattern)
                for pattern in patterns.values()
            )
            return [mask.to_numpy(zero_copy_only=False) for mask in masks]

        votes = [
            *(
                np.bincount(text_indices, in_lexicon[term_indices], len(texts)) > 0
                for in_lexicon in self._members
            ),
            *match_patterns(TOXIC_PATTERNS),
            (abusive_counts >= 2)
            & (abusive_counts >= LOW_DENSITY_THRESHOLD * word_counts),
            (abusive_counts >= 1)
            & (abusive_counts >= HIGH_DENSITY_THRESHOLD * word_counts),
            *match_patterns(CLEAN_PATTERNS),
            abusive_counts == 0,
            (abusive_counts >= 1)
            & (abusive_counts < LOW_DENSITY_THRESHOLD * word_counts),
        ]
        return np.column_stack(votes), abusive_counts
