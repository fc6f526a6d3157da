"""The command line of the corpus jobs: ``python -m tillhouse.llm --help``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Sequence

from tillhouse import llm
from tillhouse.session import build_session

JOBS = {
    name.removeprefix("run_"): job
    for module in pkgutil.iter_modules(llm.__path__)
    if module.name != "__main__"
    for name, job in vars(
        importlib.import_module(f"{llm.__name__}.{module.name}")
    ).items()
    if name.startswith("run_") and inspect.isfunction(job)
}

# Maps each job-specific parameter to its CLI flag and help text.
_OPTIONS = {
    "vocabulary_path": (
        "--vocabulary",
        "byte-level BPE file; by default the one in TOKENIZER_DIR",
    ),
    "folder": ("--shards", "new or empty folder for the shards"),
    "key": ("--key", "text that decides the training order"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse.llm", description="Prepare a corpus for training, with Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        sub = subparsers.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        sub.add_argument("--data", required=True, help="folder of input tables")
        sub.add_argument(
            "--output",
            help="new folder for the result as Parquet; by default some rows are shown",
        )
        for parameter, (flag, help_text) in _OPTIONS.items():
            if parameter in inspect.signature(job).parameters:
                # --shards is required because shards written to the work folder are deleted on exit.
                sub.add_argument(
                    flag, dest=parameter, required=parameter == "folder", help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    options = {
        name: value
        for name, value in vars(args).items()
        if name in _OPTIONS and value is not None
    }
    result_df = JOBS[args.job](build_session(args.master), args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
