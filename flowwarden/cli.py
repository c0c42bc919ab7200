"""The command line: `run` for the seven stages, `job` for any single job, `jobs` to list them."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace

from flowwarden.catalog import jobs
from flowwarden.session import build_session
from flowwarden.sources.workspace import Workspace
from flowwarden.stages.sequence import (
    STAGES,
    RunSettings,
    StageFailed,
    run_stage,
    run_stages,
    run_summary,
)

log = logging.getLogger(__name__)

# Each option's `dest` names either a job parameter or a field of one of the job's settings dataclasses.
_OPTIONS = {
    "--cap": dict(
        dest="cap",
        type=int,
        help="keep at most this many flows per class when ingesting or sampling",
    ),
    "--fit-rows": dict(
        dest="rows_per_class",
        type=int,
        help="fit each forest on at most this many rows per class",
    ),
    "--trees": dict(dest="trees", type=int, help="trees in a new forest"),
    "--seed": dict(dest="seed", type=int, help="seed of all random choices"),
    "--features": dict(
        dest="feature_headers",
        nargs="+",
        help="header names of the columns that a new model uses",
    ),
    "--high": dict(
        dest="high", type=float, help="escalate automatically from this score"
    ),
    "--low": dict(dest="low", type=float, help="close automatically up to this score"),
    "--reasons": dict(dest="reasons", type=int, help="reasons in an explanation"),
    "--retrain-recall": dict(
        dest="retrain_recall",
        type=float,
        help="a recall below this calls for retraining",
    ),
    "--targets": dict(
        dest="target_count", type=int, help="features that the stress tests move"
    ),
    "--poison-percents": dict(
        dest="poison_percents", type=int, nargs="+", help="shares of labels to invert"
    ),
    "--drift-levels": dict(
        dest="drift_levels",
        type=float,
        nargs="+",
        help="adaptation per simulated month, 0 to 1",
    ),
    "--owner": dict(dest="model_owner", help="who answers for the model"),
    "--captures": dict(
        dest="captures_dir",
        help="folder in which CSV captures land, for the capture stream",
    ),
    "--model-version": dict(
        dest="model_version",
        help="score with this version instead of the current model",
    ),
    "--every": dict(
        dest="interval",
        help="keep a stream running at this interval, such as '1 minute'",
    ),
    "--files-per-batch": dict(
        dest="files_per_batch",
        type=int,
        help="the most files that a stream takes at a time",
    ),
    "--state-partitions": dict(
        dest="state_partitions", type=int, help="partitions of a new stream's state"
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flowwarden").setLevel(logging.INFO)
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    try:
        settings = _resolve_arguments(
            RunSettings if args.command == "run" else jobs()[args.name], args
        )
    except ValueError as exc:
        parser.error(str(exc))

    workspace = Workspace(build_session(args.master), args.output)
    if args.command == "run":
        return _run(workspace, RunSettings(args.input, **settings), args.stage)
    result_df = jobs()[args.name](workspace.spark, args.input, **settings)
    workspace.write_table(args.name, result_df).show()
    return 0


def _parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output", required=True, help="folder for data/, models/ and reports/"
    )
    common.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    for flag, spec in _OPTIONS.items():
        common.add_argument(flag, **spec)

    parser = argparse.ArgumentParser(prog="flowwarden", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs")

    run_parser = commands.add_parser(
        "run",
        parents=[common],
        help="run the seven stages, or go on with a stopped run",
    )
    run_parser.add_argument(
        "--input", required=True, help="a CSV capture or a folder of them"
    )
    run_parser.add_argument(
        "--stage",
        choices=STAGES,
        help="run only this stage, on the stored outputs of earlier ones",
    )

    job_parser = commands.add_parser(
        "job", parents=[common], help="run one job and store its result under its name"
    )
    job_parser.add_argument("name", choices=jobs(), metavar="name")
    job_parser.add_argument(
        "--input", required=True, help="folder with the input tables"
    )
    return parser


def _resolve_arguments(target: Callable, args: argparse.Namespace) -> dict:
    """Build keyword arguments for `target` by applying CLI overrides to its defaults."""
    params = inspect.signature(target).parameters
    kwargs = {"output_dir": args.output} if "output_dir" in params else {}
    overrides = {
        name: {} for name, param in params.items() if is_dataclass(param.default)
    }
    for flag, spec in _OPTIONS.items():
        name = spec["dest"]
        if (value := getattr(args, name)) is None:
            continue
        dests = [
            overrides[key]
            for key in overrides
            if name in {field.name for field in fields(params[key].default)}
        ]
        if name in params:
            dests.append(kwargs)
        if not dests:
            raise ValueError(f"{getattr(args, 'name', 'a run')} does not take {flag}")
        for dest in dests:
            dest[name] = tuple(value) if isinstance(value, list) else value
    return kwargs | {
        name: replace(params[name].default, **changes)
        for name, changes in overrides.items()
    }


def _run(workspace: Workspace, settings: RunSettings, only_stage: str | None) -> int:
    try:
        if only_stage:
            run_stage(only_stage, workspace, settings)
        else:
            run_stages(workspace, settings)
            run_summary(workspace, settings.policy).show(vertical=True, truncate=False)
    except StageFailed as exc:
        log.exception("%s", exc)
        return 1
    return 0
