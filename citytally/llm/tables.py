"""Corpus table definitions and their schemas."""

from citytally.sources.feeds import Feed

DOCUMENTS = Feed(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)

LABELS = Feed("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})

PAGES = Feed("pages", {"page_id": "bigint", "url": "string", "html": "string"})

EMBEDDINGS = Feed(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
)
