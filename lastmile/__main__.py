"""Command-line entry points of the jobs.

    python -m lastmile parcel-batch   --tables DIR --out DIR
    python -m lastmile parcel-stream  --tables DIR --out DIR [--every "5 seconds"]
    python -m lastmile order-archive  --tables DIR --out DIR [--every ...]
    python -m lastmile status-ingest  --tables DIR --out DIR [--every ...]
    python -m lastmile carrier-replies --tables DIR --out DIR [--every ...]
    python -m lastmile item-refresh   --tables DIR --out DIR
    python -m lastmile refresh        --tables DIR --out DIR [--every "5 minutes"]
    python -m lastmile missed-parcels --tables DIR --out DIR
    python -m lastmile order-repair   --tables DIR --out DIR
    python -m lastmile dispatch       --tables DIR --out DIR --carrier URL

``--tables`` is the folder holding the log tables; ``--out`` the folder the
job writes to (its checkpoints, tables and cursors live there, so a second
run resumes where the first stopped). Streams run until stopped when
``--every`` is given, else they process what is available and stop.
"""

from __future__ import annotations

import argparse
import json

from lastmile.session import build_session


def _trigger(every: str | None) -> dict:
    return {"processingTime": every} if every else {"availableNow": True}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lastmile")
    parser.add_argument("job", choices=["parcel-batch", "parcel-stream", "order-archive",
                                        "status-ingest", "carrier-replies", "item-refresh", "refresh",
                                        "missed-parcels", "order-repair", "dispatch"])
    parser.add_argument("--tables", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--every", default=None, help="stream trigger interval, e.g. '5 seconds'")
    parser.add_argument("--carrier", default=None, help="address that dispatch posts parcels to")
    parser.add_argument("--print", action="store_true", help="parcel-stream also prints every message, which passes all of them through the driver")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(f"lastmile-{args.job}", master=args.master)
    from lastmile.operators.orders import valid_orders
    from lastmile.plans import dispatch, jobs, messages, queries
    from lastmile.sources.tables import read_table, stream_table
    from lastmile.streaming import jobs as streams
    from lastmile.streaming.parcels import console_tap, start_parcel_stream
    from lastmile.streaming.runner import run_to_end, start

    if args.job == "parcel-batch":
        print(json.dumps(jobs.run_parcel_batch(spark, args.tables, args.out)))
    elif args.job == "item-refresh":
        print(jobs.run_item_master_refresh(spark, args.tables, f"{args.out}/items"))
    elif args.job == "carrier-replies":
        run_to_end(start(stream_table(spark, args.tables, "carrier_replies"),
                         lambda df, bid: jobs.ingest_carrier_replies(
                             df, valid_orders(read_table(spark, args.tables, "order_feed")), args.out, bid),
                         f"{args.out}/checkpoint", trigger=_trigger(args.every)))
    elif args.job == "parcel-stream":
        started = start_parcel_stream(spark, stream_table(spark, args.tables, "order_feed"),
                                      lambda: read_table(spark, args.tables, "item_master"), args.out,
                                      trigger=_trigger(args.every), tap=console_tap if args.print else None)
        print(json.dumps(run_to_end(*started)))
    elif args.job == "order-archive":
        run_to_end(start(stream_table(spark, args.tables, "order_feed"),
                         lambda df, bid: streams.archive_batch(df, args.out, bid),
                         f"{args.out}/checkpoint", trigger=_trigger(args.every)))
    elif args.job == "status-ingest":
        run_to_end(start(stream_table(spark, args.tables, "status_feed"),
                         lambda df, bid: jobs.status_ingest_batch(df, args.out, bid),
                         f"{args.out}/checkpoint", trigger=_trigger(args.every)))
    elif args.job == "refresh":
        run_to_end(streams.refresh_from_streams(spark, args.tables, args.out, _trigger(args.every)))
    elif args.job == "missed-parcels":
        messages.send_missed_parcels(spark, args.tables, args.out)
    elif args.job == "order-repair":
        messages.send_repaired_orders(spark, args.tables, args.out)
    elif args.job == "dispatch":
        dispatch.dispatch_parcels(queries.parcel_totals(spark, args.tables), queries.order_decode(spark, args.tables),
                                  dispatch.posting_to(args.carrier), args.out)
    spark.stop()


if __name__ == "__main__":
    main()
