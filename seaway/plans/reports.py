"""What jobs tell the person who runs them."""

from __future__ import annotations

import sys


def report(text: object) -> None:
    """Print to standard error, which leaves standard output to the caller's own results."""
    print(text, file=sys.stderr)
