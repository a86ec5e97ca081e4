"""Shared schemas and fixed vocabularies of the unit model."""

from pyspark.sql import types as T

TOKEN = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("tag", T.StringType()),
])

NODE = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("parent", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("lo", T.IntegerType()),
    T.StructField("hi", T.IntegerType()),
])

# A constituency tree stored flat: tokens with part-of-speech tags, and the
# nodes in preorder (ROOT is id 0 with parent -1, [lo, hi) is a token span).
TREE = T.StructType([
    T.StructField("tokens", T.ArrayType(TOKEN)),
    T.StructField("nodes", T.ArrayType(NODE)),
])

TREE_DDL = (
    "struct<tokens:array<struct<word:string,tag:string>>,"
    "nodes:array<struct<id:int,parent:int,label:string,lo:int,hi:int>>>"
)

# Subsets of patterns by how far their prerequisites were split, in the order
# used to number units.
SUBSET_ORDER = ["no_prerequisite", "no_splitted", "text_splitted", "sentence_splitted"]

# Split labels that mark a piece as a bare conjunction or punctuation.
GARBAGE_LABELS = ["CC", ",", "."]

# Labels that the subject walk may step into.
SUBJECT_PATH_LABELS = ["ROOT", "S", "NP"]

# Tag fragments that mark a content word (matched anywhere in the tag).
CONTENT_TAG_PATTERN = "NN|VB|JJ|RB"

# Classes in registration order; ties in the model go to the earlier class.
RULE_CLASSES = ["adversary", "target"]

PARTS_ITEM = T.StructType([
    T.StructField("class", T.StringType()),
    T.StructField("raw", T.StringType()),
    T.StructField("japanese", T.StringType()),
])
