"""Operations of a text-corpus pipeline: filtering, deduplication, scoring, search and token output."""
