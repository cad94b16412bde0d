"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents or pages:

* ``quality``        -- rules and boosted trees that keep or reject documents
* ``jaccard``        -- near-duplicate join on word shingles
* ``decontaminate``  -- benchmark questions found in documents, re-parameterised ones too
* ``mixing``         -- sampling documents towards target source, language and topic weights
* ``token_files``    -- token ids in Huffman-coded block files
* ``licenses``, ``secrets``, ``toxicity`` -- scans of whole texts
* ``extraction``     -- the article of an HTML page, without its site's furniture
* ``gru``            -- log-probability of whole texts under a recurrent language model
* ``whitening``      -- whitened principal components of embeddings
* ``variants``       -- misspelt words and the frequent words they stand for
* ``simhash``        -- near duplicates by fingerprints of few different bits

``jobs`` applies them to a folder of tables.
"""
