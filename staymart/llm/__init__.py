"""Preparation of text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns DataFrames, and a query of
``(spark, root)`` that applies it to the tables ``documents``, ``pages``, ``benchmark``,
``labels`` and ``embeddings`` under ``root``:

    decontamination     find documents that quote benchmark items
    warc_packages       write and range-read WARC archives packed in ZIP files
    url_reputation      allow or block URLs by rules and by the record of their hosts
    piece_sampling      reproducible sampled subword segmentations, decoded without loss
    quality_rules       rule counts per document and failure rates per host
    sharding            shards that all hold the corpus's mixture of sources
    quality_cotraining  a quality score learned from text and metadata together
    toxicity            toxic passages and a calibrated score per document
    line_dedup          drop lines that many documents share
    simhash_dedup       groups of near-duplicate documents by fingerprint distance
    spelling_variants   words one edit apart, and the frequent form of each
    exact_search        the largest inner products of each query vector
    hard_negatives      close vectors of another label for each anchor and positive

``text`` and ``tables`` hold the column expressions and joins that they share, ``beta`` the
empirical prior for rates, and ``vector_blocks`` the comparison of vectors in blocks.
"""
