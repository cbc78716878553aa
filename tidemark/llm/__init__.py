"""Text operators for preparing language-model training data.

chat            collapse logged snapshots of a conversation and render the rest
minhash         document fingerprints and word-shingle near-duplicates
token_counts    token counts behind a cache keyed by content digest
bpe             byte-pair encoding and decoding over shared word prefixes
mixing          per-document repetition rates that reach target domain weights
quality         quality scores from random-indexing word vectors
simhash         near-duplicate groups within a Hamming radius
language        language identification with high-dimensional letter profiles
licenses        licence notices recognised sentence by sentence
neighbours      approximate nearest neighbours over pruned graphs
queries         the jobs over a folder of tables

Each operator takes a DataFrame and reads only the columns that it names, so
extra columns never clash with its own.
"""
