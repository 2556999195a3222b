"""Preparing text corpora for language-model training.

Each module is one operator over a DataFrame of texts, URLs or vectors;
``jobs`` binds the operators to the corpus tables.

``language``      word-first language identification with n-gram back-off
``shingle_join``  near-duplicate classes by 5-word shingle similarity
``decontaminate`` benchmark passages found despite small edits
``pii``           personal data spans: patterns, checksums, context words
``bpe``           byte-pair encoding and decoding by a token automaton
``token_store``   token ids in compressed byte planes with a chunk index
``toxicity``      sparse online logistic regression over hashed n-grams
``repeats``       long byte strings repeated across documents
``vector_search`` exact top-k inner products over quantised vectors
``urls``          URL rules and a character language-model filter
``manifest``      hash tree over a table, with proofs for single rows
``negatives``     hard negatives for contrastive training
``pieces``        SentencePiece encoding and decoding by distinct words
"""
