"""Command-line interface: ``python -m legwork.llm JOB DATA_DIR [options]``."""

from collections.abc import Sequence

from legwork import cli
from legwork.llm import queries

JOBS = (
    queries.archived_pages,
    queries.curve_shards,
    queries.main_texts,
    queries.near_duplicate_components,
    queries.near_duplicate_link_counts,
    queries.nearest_neighbours,
    queries.predicted_languages,
    queries.quality_verdicts,
    queries.recurring_passage_removal,
    queries.source_mixture,
    queries.token_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    cli.main(
        argv,
        cli.build_jobs_parser(
            jobs_by_name, "legwork.llm", "Text prepared for language models."
        ),
    )


if __name__ == "__main__":
    main()
