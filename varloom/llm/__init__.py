"""Preparation of text corpora for training language models.

==================  =====================================================================
``extraction``      main-text extraction from web pages, using a suffix array per host
``language``        language identification, by family and then by pairwise SVMs
``quality_rules``   repetition rules and a calibrated n-gram logistic regression
``quality_model``   an additive quality model with pairwise interactions
``near_duplicates`` near-duplicate clustering, using MinHash with tensored bands
``repeats``         deduplication of long substrings, using multiple suffix arrays
``mixing``          token budgets over a hierarchy of domains, languages and sources
``packing``         sum-of-squares bin packing into training sequences
``records``         token IDs as checksummed binary records with an offset index
``search``          exact term-at-a-time inner-product search
``queries``         jobs that run each of these steps on a directory of tables
==================  =====================================================================

Nothing else in Varloom depends on this package.
"""
