"""Parse raw chat transcripts into canonical turns, inferring roles with a hidden Markov model.

Each non-blank line has one of six hidden states: it starts or continues a system, user or assistant turn. The
observations are the line's candidate speaker marker, if any, and its layout. Viterbi decoding combines these with
the transition probabilities between turns, so the parser handles unseen speaker names, missing markers, and lines
that only look like markers.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.llm.batches import Columns, add_computed_columns, map_slices
from eigentide.operators.joins import measure

ROLES = ("system", "user", "assistant")

# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Common speaker names. These seed the prior, so they are recognized without training data.
ROLE_ALIASES = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "customer", "question"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer"),
}

# State 2r starts a turn of role r, and state 2r + 1 continues it. The initial state has the last index, N_STATES.
N_STATES = 2 * len(ROLES)
_IS_TURN_START = np.arange(N_STATES) % 2 == 0
_ALLOWED_TRANSITIONS = _IS_TURN_START | (
    np.arange(N_STATES + 1)[:, None] // 2 == np.arange(N_STATES) // 2
)

_SPEAKER_MARKER_PATTERN = re.compile(
    r"(#{1,4} |\[|<\|?|\*\*)?([^\W\d_]\w{0,19})(:\*\*|\*\*:|\]:?|\|?>|:)(?: |\r?$)"
)
_FEATURES = ("speaker", "marker", "rotation", "length", "ending")
_PREVIOUS, _RARE = "previous", "(rare)"
_PARSED_SCHEMA = """turns array<struct<role: string, content: string>>, rendered string,
    assistant_spans array<struct<start: int, end: int>>"""

Counts = Mapping[tuple[str, str], np.ndarray]


class _Line(NamedTuple):
    number: int
    marker_length: int
    features: tuple[str, ...]


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities: a state transition matrix, and per-state emissions indexed by feature and value."""

    transitions: np.ndarray
    emissions: tuple[dict[str, np.ndarray], ...]

    def parse(self, transcripts: DataFrame) -> DataFrame:
        """Parse ``text`` and add ``turns``, ``rendered`` (ChatML) and ``assistant_spans`` (offsets in ``rendered``).

        Speaker markers and trailing blank lines are stripped from the content. Spans are zero-based code point offsets
        covering the training target: the assistant's content and its closing delimiter. Delimiters inside content are
        escaped with a space after ``<|`` when rendered, to prevent turn injection. Ties between paths go to the earlier
        role. Null or blank text has no turns and renders as an empty string. Rows are parsed independently, regardless
        of length. Existing output columns are replaced and other columns pass through.
        """
        broadcast_model = transcripts.sparkSession.sparkContext.broadcast(
            (self.transitions, self.emissions)
        )

        def parse_texts(texts: pa.Array) -> Columns:
            turns = [
                _parse_turns(text or "", *broadcast_model.value)
                for text in texts.to_pylist()
            ]
            rendered, spans = zip(*map(_render_turns, turns))
            return {"turns": turns, "rendered": rendered, "assistant_spans": spans}

        return add_computed_columns(transcripts, parse_texts, _PARSED_SCHEMA)


def fit_transcript_model(
    examples: DataFrame, min_share: float = 1e-4
) -> TranscriptModel:
    """Fit a model on ``examples`` with ``text`` and ``openings``, the (zero-based line, role) of each turn start.

    Lines whose role is null or not in ``ROLES`` are ignored. To bound the model size, feature values seen only once or
    on less than ``min_share`` of the lines are pooled as rare. With no examples, the prior covers common markers.
    """
    schema = "feature string, value string, state int, uses bigint"
    partial_counts = map_slices(
        examples.select("text", "openings").dropna(), _count_features, schema
    )
    counts_by_state = F.array(
        *(F.expr(f"sum(if(state = {state}, uses, 0))") for state in range(N_STATES))
    )
    counts = partial_counts.groupBy("feature", "value").agg(
        counts_by_state.alias("uses"), F.sum("uses").alias("total")
    )
    counts = measure(
        counts, n_lines=f"coalesce(sum(if(feature = '{_FEATURES[0]}', total, 0)), 0)"
    )
    is_common = (F.col("total") >= max(2, min_share * counts.figures["n_lines"])) | (
        F.col("feature") == _PREVIOUS
    )
    pooled = counts.frame.groupBy(
        "feature", F.when(is_common, F.col("value")).otherwise(_RARE).alias("value")
    )
    rows = pooled.agg(
        F.array(*(F.sum(F.col("uses")[state]) for state in range(N_STATES)))
    ).collect()
    return model_from_counts(
        {
            (feature, value): np.array(state_counts)
            for feature, value, state_counts in rows
        }
    )


def model_from_counts(observed_counts: Counts) -> TranscriptModel:
    """Build a model from the per-state counts of each (feature, value), with additive smoothing and a weak prior."""
    prior = _prior_counts()
    counts = {
        key: 0.1 + prior.get(key, 0) + observed_counts.get(key, 0)
        for key in sorted({*prior, *observed_counts})
    }
    transition_counts = _ALLOWED_TRANSITIONS * np.array(
        [counts[_PREVIOUS, str(state)] for state in range(N_STATES + 1)]
    )
    transitions = np.log(
        transition_counts / transition_counts.sum(axis=1, keepdims=True),
        out=np.full(transition_counts.shape, -np.inf),
        where=_ALLOWED_TRANSITIONS,
    )
    emissions = []
    for feature in _FEATURES:
        value_counts = {
            value: counts[name, value] for name, value in counts if name == feature
        }
        total = sum(value_counts.values())
        emissions.append(
            {
                value: np.log(state_counts / total)
                for value, state_counts in value_counts.items()
            }
        )
    return TranscriptModel(transitions, tuple(emissions))


def viterbi(
    transitions: np.ndarray, log_likelihoods: Sequence[np.ndarray]
) -> list[int]:
    """Return the most likely state sequence for one or more lines, given each line's per-state log likelihoods."""
    best_scores = transitions[-1] + log_likelihoods[0]
    backpointers = []
    for line_scores in log_likelihoods[1:]:
        path_scores = best_scores[:, None] + transitions[:-1]
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0) + line_scores
    states = [int(best_scores.argmax())]
    for prev_states in reversed(backpointers):
        states.append(int(prev_states[states[-1]]))
    return states[::-1]


def _prior_counts() -> Counts:
    """Return prior pseudocounts: markers start turns, aliases indicate the role, and user and assistant alternate."""
    counts = {(feature, _RARE): np.ones(N_STATES) for feature in _FEATURES}
    counts["speaker", _RARE] = np.where(_IS_TURN_START, 1.0, 0.5)
    counts["speaker", ""] = 20.0 * ~_IS_TURN_START
    for after_blank in (False, True):
        counts["marker", f"none {after_blank}"] = 8.0 * ~_IS_TURN_START
        counts["marker", f"fenced {after_blank}"] = 2.0 * ~_IS_TURN_START
        counts["marker", f"usual {after_blank}"] = 10.0 * _IS_TURN_START
    for role_index, speakers in enumerate(ROLE_ALIASES.values()):
        for speaker in speakers:
            counts["speaker", speaker] = (
                20 / len(speakers) * (np.arange(N_STATES) == 2 * role_index)
            )
    for state in range(N_STATES + 1):
        next_role = ROLES.index(
            "assistant" if state // 2 == ROLES.index("user") else "user"
        )
        counts[_PREVIOUS, str(state)] = 0.5 + 4.0 * np.isin(
            np.arange(N_STATES), [2 * next_role, state | 1]
        )
    return counts


def _extract_line_features(lines: Sequence[str]) -> list[_Line]:
    """Extract the ``_FEATURES`` values for each non-blank line."""
    markers = [_SPEAKER_MARKER_PATTERN.match(line) for line in lines]
    style_counts = Counter(marker.group(1, 3) for marker in markers if marker)
    expected_style = (
        markers[0].group(1, 3)
        if markers[0]
        else max(style_counts, key=style_counts.get, default=None)
    )
    observations, recent_speakers, in_code_block, after_blank = [], [], False, True
    for line_number, (line, marker) in enumerate(zip(lines, markers)):
        if not line.strip():
            after_blank = True
            continue
        marker_type, speaker, rotation = "fenced" if in_code_block else "none", "", ""
        if marker and not in_code_block:
            marker_type, speaker = (
                "usual" if marker.group(1, 3) == expected_style else "unusual"
            ), marker[2].lower()
            # Number of distinct other speakers since this speaker last appeared.
            rotation = (
                str(recent_speakers.index(speaker))
                if speaker in recent_speakers
                else f"new {len(recent_speakers)}"
            )
            recent_speakers = [
                speaker,
                *(other for other in recent_speakers if other != speaker),
            ][:3]
        last_char = line.rstrip()[-1]
        features = (
            speaker,
            f"{marker_type} {after_blank}",
            rotation,
            str(len(line).bit_length()),
            "a" if last_char.isalnum() else last_char,
        )
        observations.append(_Line(line_number, marker.end() if marker else 0, features))
        in_code_block = in_code_block != (line.count("```") % 2 == 1)
        after_blank = False
    return observations


def _count_features(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slices:
        counts = Counter()
        for text, turn_starts in zip(
            batch["text"].to_pylist(), batch["openings"].to_pylist()
        ):
            role_by_line = {
                turn_start["line"]: turn_start["role"]
                for turn_start in turn_starts
                if turn_start
            }
            prev_state, role = N_STATES, None
            for line in _extract_line_features(text.split("\n")):
                role = role_by_line.get(line.number, role)
                state = (
                    2 * ROLES.index(role) + (line.number not in role_by_line)
                    if role in ROLES
                    else None
                )
                if state is not None:
                    counts.update(
                        (feature, value, state)
                        for feature, value in zip(_FEATURES, line.features)
                    )
                    if prev_state is not None:
                        counts[_PREVIOUS, str(prev_state), state] += 1
                prev_state = state
        if counts:
            yield dict(
                zip(("feature", "value", "state"), zip(*counts)),
                uses=list(counts.values()),
            )


def _parse_turns(
    text: str, transitions: np.ndarray, emissions: Sequence[Mapping[str, np.ndarray]]
) -> list[tuple[str, str]]:
    lines = text.split("\n")
    observations = _extract_line_features(lines)
    if not observations:
        return []
    log_likelihoods = [
        sum(
            log_probs.get(value, log_probs[_RARE])
            for log_probs, value in zip(emissions, line.features)
        )
        for line in observations
    ]
    turn_starts = [
        (line, state)
        for line, state in zip(observations, viterbi(transitions, log_likelihoods))
        if _IS_TURN_START[state]
    ]
    turn_ranges = pairwise([*(line.number for line, _ in turn_starts), len(lines)])
    turns = []
    for (line, state), (start, end) in zip(turn_starts, turn_ranges):
        first_line = lines[start][line.marker_length :]
        content = [first_line] * bool(first_line) + lines[start + 1 : end]
        while content and not content[-1].strip():
            content.pop()
        turns.append((ROLES[state // 2], "\n".join(content)))
    return turns


def _render_turns(
    turns: Sequence[tuple[str, str]],
) -> tuple[str, list[tuple[int, int]]]:
    parts, spans, offset = [], [], 0
    for role, content in turns:
        for delimiter in (TURN_START, TURN_END):
            content = content.replace(delimiter, delimiter.replace("<|", "<| "))
        header = f"{TURN_START}{role}\n"
        parts.append(f"{header}{content}{TURN_END}\n")
        if role == "assistant":
            spans.append((offset + len(header), offset + len(parts[-1]) - 1))
        offset += len(parts[-1])
    return "".join(parts), spans
