"""CLI for the corpus manifests, e.g. `python -m samecar.llm exact_copies corpus --save reports`."""

from samecar import cli
from samecar.llm import queries

cli.main(
    modules=[queries],
    program="python -m samecar.llm",
    purpose="Prepare a text corpus for training.",
)
