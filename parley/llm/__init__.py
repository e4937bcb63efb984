"""Jobs that prepare documents for training language models.

Each module holds one step (deduplication, classifiers, mixing, packing, ...) as functions from
DataFrame to DataFrame; ``queries`` applies each step to the stored tables.
"""
