"""Command-line entry points for the batch jobs: ``python -m amity JOB ...``.

Each command builds a Spark session (configure the cluster with the usual
``spark-submit`` options or ``SPARK_*`` settings), runs one job and exits.
Inputs may be Parquet line tables (``*.parquet``) or folders of text files.
"""

from __future__ import annotations

import argparse
import sys


def _session():
    from amity.session import get_session

    return get_session()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="amity", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    seen_help = "folder of the visited set; default: the folder seen under spark.checkpoint.dir"

    p = sub.add_parser("build-mutual-pairs", help="write mutual pairs of follow files as src<TAB>dst")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--strict", action="store_true", help="fail on the first malformed line")

    p = sub.add_parser("build-repeated-pairs", help="write pairs that occur more than once, undirected")
    p.add_argument("input")
    p.add_argument("output")

    p = sub.add_parser("load-edge-table", help="replace the keyed edge table; reset the visited set to USER")
    p.add_argument("input")
    p.add_argument("table")
    p.add_argument("user", type=int)
    p.add_argument("--seen", help=seen_help)

    p = sub.add_parser("load-adjacency", help="replace the adjacency table from pair files; reset the visited set")
    p.add_argument("input")
    p.add_argument("table")
    p.add_argument("user", type=int)
    p.add_argument("--seen", help=seen_help)
    p.add_argument("--directed", action="store_true", help="out-lists only")
    p.add_argument("--unsplit", action="store_true", help="one sorted range instead of ten")
    p.add_argument("--strict", action="store_true")

    p = sub.add_parser("count-seen", help="print the size of a visited set")
    p.add_argument("seen", nargs="?", help=seen_help)

    p = sub.add_parser("expand-one-hop", help="look up the friends of a frontier file's users; add them to the visited set")
    p.add_argument("lists", help="stored friend lists (row_key, friends)")
    p.add_argument("frontier", help="one user per line")
    p.add_argument("output", help="folder for the next frontier; reuse it to resume")
    p.add_argument("--seen", help=seen_help)

    p = sub.add_parser("list-neighbors", help="write the users paired with SOURCE, one per line")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("source", type=int)

    p = sub.add_parser("closure-round", help="write one closure round from SOURCE as text pairs")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("source", type=int)

    p = sub.add_parser("reach", help="count users within HOPS mutual friendships of SOURCE")
    p.add_argument("input")
    p.add_argument("source", type=int)
    p.add_argument("hops", type=int)
    p.add_argument("work", help="folder for the graph, each hop and the visited set; reuse it to resume")

    p = sub.add_parser("reach-by-closure", help="list SOURCE's neighbours after ROUNDS closure rounds")
    p.add_argument("input")
    p.add_argument("source", type=int)
    p.add_argument("rounds", type=int)
    p.add_argument("work")

    p = sub.add_parser("sample-lines", help="keep each line with a percentage")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("percentage", type=float, nargs="?", default=50.0)
    p.add_argument("--seed", type=int)

    p = sub.add_parser("pick-random", help="pick start users weighted by their follow lines")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("-n", type=int, default=5)
    p.add_argument("--seed", type=int, default=42)

    args = parser.parse_args(argv)
    if args.job == "sample-lines":
        from amity.operators.sampling import check_percentage

        check_percentage(args.percentage)
    spark = _session()

    from amity.plans import graph, reach, samples
    from amity.sources.tables import VersionedTable, work_root

    seen = getattr(args, "seen", None) or f"{work_root(spark)}/seen"
    if args.job == "build-mutual-pairs":
        graph.build_mutual_pairs_job(spark, args.input, args.output, args.strict)
    elif args.job == "build-repeated-pairs":
        graph.build_repeated_pairs_job(spark, args.input, args.output)
    elif args.job == "load-edge-table":
        graph.load_edge_table_job(spark, args.input, args.table, seen, args.user)
    elif args.job == "load-adjacency":
        graph.load_adjacency_job(
            spark, args.input, args.table, seen, args.user, not args.directed, None if args.unsplit else 10, args.strict
        )
    elif args.job == "count-seen":
        from amity.operators.traversal import count_seen

        print(f"seen: {count_seen(VersionedTable(spark, seen).read(schema='id long')).first()['seen']}")
    elif args.job == "expand-one-hop":
        reach.expand_one_hop_job(spark, args.lists, args.frontier, args.output, seen)
    elif args.job == "list-neighbors":
        reach.list_neighbors_job(spark, args.input, args.output, args.source)
    elif args.job == "closure-round":
        reach.closure_round_job(spark, args.input, args.output, args.source)
    elif args.job == "reach":
        print(f"reached: {reach.reach_count_from_user_job(spark, args.input, args.source, args.hops, args.work).first()['reached']}")
    elif args.job == "reach-by-closure":
        reach.reach_by_closure_chain_job(spark, args.input, args.source, args.rounds, args.work)
    elif args.job == "sample-lines":
        samples.sample_lines_job(spark, args.input, args.output, args.percentage, args.seed)
    elif args.job == "pick-random":
        samples.pick_random_users_job(spark, args.input, args.output, args.n, args.seed)
    return 0


if __name__ == "__main__":
    sys.exit(main())
