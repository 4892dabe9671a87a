"""Regular expressions for JSON text. Possessive quantifiers prevent backtracking on long values."""

SPACE = r"[ \t\r\n]*+"
BLANK = rf"^{SPACE}\z"
STRING = r'"(?:[^"\\]++|\\.)*+"'
WORD = r"[\w.+-]++"


def balanced_brackets_pattern(max_depth: int) -> str:
    """Build a regex matching JSON text with balanced brackets nested up to ``max_depth`` levels."""
    nested = (
        rf"|[\[{{]{balanced_brackets_pattern(max_depth - 1)}[\]}}]" if max_depth else ""
    )
    return rf'(?:[^"\\\[\]{{}}]++|{STRING}{nested})*+'
