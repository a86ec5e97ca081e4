"""Run the whole job from the command line.

    python -m partsmith <input folder> <output folder> [options]

The input folder holds the tables as ``<name>.parquet``; the output folder
receives the stage runs, the unit table and the parts-list XML.  The reports
are printed as one JSON line each.
"""

from __future__ import annotations

import argparse
import datetime
import json
import pkgutil
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from partsmith.plans.jobs import catalog_to_parts, import_sheet
from partsmith.plans.pipeline import PartsPipeline, PipelineOptions
from partsmith.plans.services import Services, with_answers
from partsmith.session import apply_recommended_conf
from partsmith.sources.tables import read_inputs
from partsmith.sources.xml_docs import catalog_loads


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="partsmith", description="Catalog loads to the classified, translated parts list.")
    parser.add_argument("input", help="folder of input tables (<name>.parquet)")
    parser.add_argument("output", help="folder for stage runs, the unit table and the parts-list XML")
    parser.add_argument("--annotate-misses", action="store_true", help="give texts without a stored tree a stand-in tree")
    parser.add_argument(
        "--catalog-xml", nargs=3, action="append", metavar=("PATH", "RELEASE", "TIME"), help="a catalog document, its release and load time (ISO), to use instead of the table attack_patterns; may be given for each release"
    )
    parser.add_argument("--labels", nargs=2, metavar=("SHEET", "ANNOTATOR"), help="a filled-in labelling sheet (CSV) to add to the hand labels")
    parser.add_argument("--parser", metavar="MODULE:FUNCTION", help="parses texts without a stored tree")
    parser.add_argument("--translator", metavar="MODULE:FUNCTION", help="translates texts without a stored translation")
    parser.add_argument("--answers", metavar="FOLDER", help="keeps the answers of both (default: <output>/answers)")
    parser.add_argument("--resume", nargs="+", default=[], metavar="RUN_ID", help="earlier runs whose finished stages are used as they are")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("partsmith").getOrCreate()
    apply_recommended_conf(spark)
    answers = args.answers or f"{args.output.rstrip('/')}/answers"
    documents = [catalog_loads(spark, path, release, datetime.datetime.fromisoformat(time)) for path, release, time in args.catalog_xml or []]
    catalog = reduce(DataFrame.unionByName, documents) if documents else None
    inputs = with_answers(read_inputs(spark, args.input, catalog), answers)
    services = Services(answers, *(name and pkgutil.resolve_name(name) for name in (args.parser, args.translator)))
    p = PartsPipeline(inputs, PipelineOptions(annotate_misses=args.annotate_misses))
    if args.labels:
        import_sheet(p, *args.labels, answers)
    result = catalog_to_parts(p, args.output, services=services, resume=tuple(args.resume))
    print(json.dumps({"paths": result.paths}))


if __name__ == "__main__":
    main()
