"""parley: Spark jobs that turn raw support-chat logs into scored training sets and evaluate model answers.

Layout:
  functions/  Column expressions (text cleanup, chat templates, lexicon scores)
  operators/  DataFrame -> DataFrame steps (cleaning, pairing, splits, dialogues, stats, evaluation)
  sources/    readers and writers (dialogue file trees, split folders, training CSV, trainer logs)
  plans/      end-to-end jobs over a folder of tables, one function per report or dataset
  streaming/  Structured Streaming versions of the ingest and cleaning jobs
"""

__version__ = "0.1.0"
