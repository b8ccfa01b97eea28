"""Command line: run one job over a folder of tables or over text inputs.

    python -m orbweave report NAME --tables DIR [--out DIR] [--no-print]
    python -m orbweave kmeans POINTS SEEDS OUT [--iterations R]
    python -m orbweave kmeans-converge POINTS SEEDS OUT [--threshold T] [--max-updates N]
    python -m orbweave kmeans-resume POINTS OUT
    python -m orbweave kmeans-sums POINTS SEEDS OUT          (also: python -m orbweave POINTS SEEDS OUT)
    python -m orbweave kmeans-random POINTS REPORT [--k K] [--seed S]
    python -m orbweave kmeans-random-rounds POINTS [--k K] [--iterations R] [--seed S]
    python -m orbweave kmeans-report POINTS SEEDS REPORT
    python -m orbweave ingest-friends EXPORTS OUT
    python -m orbweave validate-friend-lines --tables DIR OUT
    python -m orbweave dedup-access --tables DIR OUT
    python -m orbweave generate-points N OUT [--seed S] [--high H]

The exit status is 0 when the job finished.
"""

from __future__ import annotations

import argparse
import sys

from orbweave.plans import activity_reports, kmeans_reports, line_reports, network_reports, social_reports
from orbweave.operators import kmeans as km_ops
from orbweave.plans.social_reports import run_printed
from orbweave.sinks import write_points
from orbweave.session import build_session

REPORT_MODULES = [social_reports, activity_reports, network_reports, kmeans_reports, line_reports]
ID_LINE_REPORTS = {"popular_people"}
JOBS = {
    "report", "kmeans", "kmeans-converge", "kmeans-resume", "kmeans-sums", "kmeans-random",
    "kmeans-random-rounds", "kmeans-report", "ingest-friends", "validate-friend-lines", "dedup-access",
    "generate-points",
}


def _reports() -> dict:
    found = {}
    for mod in REPORT_MODULES:
        for attr, fn in vars(mod).items():
            if attr.endswith("_report") and not attr.startswith("run_") and callable(fn):
                found[attr[: -len("_report")]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if len(argv) == 3 and not argv[0].startswith("-") and argv[0] not in JOBS:
        argv = ["kmeans-sums", *argv]
    parser = argparse.ArgumentParser(prog="orbweave")
    sub = parser.add_subparsers(dest="job", required=True)
    rep = sub.add_parser("report")
    rep.add_argument("name", choices=sorted(_reports()))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out")
    rep.add_argument("--no-print", action="store_true")
    km = sub.add_parser("kmeans")
    km.add_argument("points")
    km.add_argument("seeds")
    km.add_argument("out")
    km.add_argument("--iterations", type=int, default=1)
    kc = sub.add_parser("kmeans-converge")
    kc.add_argument("points")
    kc.add_argument("seeds")
    kc.add_argument("out")
    kc.add_argument("--threshold", type=float, default=30.0)
    kc.add_argument("--max-updates", type=int, default=20)
    kr = sub.add_parser("kmeans-resume")
    kr.add_argument("points")
    kr.add_argument("out")
    ks = sub.add_parser("kmeans-sums")
    ks.add_argument("points")
    ks.add_argument("seeds")
    ks.add_argument("out")
    kx = sub.add_parser("kmeans-random")
    kx.add_argument("points")
    kx.add_argument("report")
    kx.add_argument("--k", type=int, default=3)
    kx.add_argument("--seed", type=int)
    kxr = sub.add_parser("kmeans-random-rounds")
    kxr.add_argument("points")
    kxr.add_argument("--k", type=int, default=3)
    kxr.add_argument("--iterations", type=int, default=3)
    kxr.add_argument("--seed", type=int)
    krp = sub.add_parser("kmeans-report")
    krp.add_argument("points")
    krp.add_argument("seeds")
    krp.add_argument("report")
    vfl = sub.add_parser("validate-friend-lines")
    vfl.add_argument("--tables", required=True)
    vfl.add_argument("out")
    ing = sub.add_parser("ingest-friends")
    ing.add_argument("exports")
    ing.add_argument("out")
    dd = sub.add_parser("dedup-access")
    dd.add_argument("--tables", required=True)
    dd.add_argument("out")
    gp = sub.add_parser("generate-points")
    gp.add_argument("n", type=int)
    gp.add_argument("out")
    gp.add_argument("--seed", type=int)
    gp.add_argument("--high", type=int, default=5000)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.job == "report":
        df = _reports()[args.name](spark, args.tables)
        if args.no_print:
            if args.out:
                df.write.parquet(args.out)
        else:
            run_printed(df, args.out, id_lines=args.name in ID_LINE_REPORTS)
    elif args.job == "kmeans":
        kmeans_reports.run_kmeans(spark, args.points, args.seeds, args.out, args.iterations)
    elif args.job == "kmeans-converge":
        run = kmeans_reports.run_kmeans_converge(spark, args.points, args.seeds, args.out, args.threshold, args.max_updates)
        print(f"updates: {run.iterations}, converged: {run.converged}")
    elif args.job == "kmeans-resume":
        run = kmeans_reports.run_kmeans_resume(spark, args.points, args.out)
        print(f"updates: {run.iterations}, converged: {run.converged}")
    elif args.job == "kmeans-sums":
        kmeans_reports.run_kmeans_partial_sums(spark, args.points, args.seeds, args.out)
    elif args.job == "kmeans-random":
        kmeans_reports.run_kmeans_random_init(spark, args.points, args.report, args.k, args.seed)
    elif args.job == "kmeans-random-rounds":
        run_printed(kmeans_reports.run_kmeans_random_rounds(spark, args.points, args.k, args.iterations, args.seed))
    elif args.job == "kmeans-report":
        kmeans_reports.run_kmeans_report(spark, args.points, args.seeds, args.report)
    elif args.job == "validate-friend-lines":
        line_reports.run_friend_lines_table_validation(spark, args.tables, args.out)
    elif args.job == "ingest-friends":
        line_reports.run_friend_export_ingest(spark, args.exports, args.out)
    elif args.job == "generate-points":
        seed = args.seed if args.seed is not None else kmeans_reports.seed_from_clock()
        write_points(km_ops.random_points(spark, args.n, seed, args.high), args.out)
    elif args.job == "dedup-access":
        activity_reports.run_distinct_access_logs(spark, args.tables, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
