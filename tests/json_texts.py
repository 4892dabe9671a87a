"""Hypothesis strategies for well-formed JSON payloads and payloads corrupted in transit."""

import json

from hypothesis import strategies as st

from tests.awkward_tables import EDGE_CASE_NAMES, EDGE_CASE_VALUES

_SPACE = st.sampled_from(["", "", " ", "\r\n\t"])
_CONTENT = st.text('ab "\\/{}[]:,\n\x00\x1f\x7féE한😀', max_size=6)


def _json_strings(contents):
    return st.builds(json.dumps, contents, ensure_ascii=st.booleans())


def _json_objects(values):
    keys = _json_strings(
        st.sampled_from(["a", "a", "b", "b", *EDGE_CASE_NAMES[:8]]) | _CONTENT
    )
    members = st.tuples(_SPACE, keys, _SPACE, st.just(":"), _SPACE, values).map("".join)
    return st.lists(members, max_size=4).map(lambda parts: "{" + ",".join(parts) + "}")


def _json_arrays(values):
    return st.lists(values, max_size=3).map(lambda parts: "[" + ", ".join(parts) + "]")


_NUMBERS = st.integers().map(str) | st.builds(
    "{}.{}e{}".format, st.integers(-999, 999), st.integers(0, 9999), st.integers(-9, 9)
)
_VALUES = st.recursive(
    st.sampled_from(EDGE_CASE_VALUES) | _NUMBERS | _json_strings(_CONTENT),
    lambda children: _json_objects(children) | _json_arrays(children),
    max_leaves=5,
)
objects = _json_objects(_VALUES)


@st.composite
def _corrupted_objects(draw):
    """Generate a JSON object that is intentionally corrupted at one position."""
    text = draw(objects.filter(lambda text: "\\ud" not in text))
    index = draw(st.integers(0, len(text)))
    suffix = text[index + draw(st.sampled_from([0, 1, len(text)])) :]
    return text[:index] + draw(st.sampled_from([*"\"'\\{}[],: ", "\\q}"])) + suffix


any_values = st.one_of(objects, objects, _VALUES, _corrupted_objects(), st.none())
