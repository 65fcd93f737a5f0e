"""Encode text as token ids using a tokenizer's vocabulary file."""

import hashlib
import os
from functools import cached_property
from itertools import batched, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from churnworks.llm.arrays import split_words

# Size of the per-worker word cache. Frequent words appear early, so entries are never evicted.
_REMEMBERED_WORDS = 500_000
_TEXTS_PER_CALL = 256
_WORDS_PER_RUN = 32
_WORD_SEPARATOR = " \x01 "
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_SPACING_PROBE = " It's  12,5\t%\n\nof\x0b(a) \x0c\N{COMBINING ACUTE ACCENT}B\r\n's . "


class Tokenizer:
    """A broadcastable tokenizer loaded from a `tokenizers` (.json) or `sentencepiece` (.model) file.

    Relative paths are resolved against TOKENIZER_DIR. Texts are encoded without truncation or BOS,
    EOS or padding tokens; special tokens in the text are handled by the underlying library.
    """

    def __init__(self, path: str | Path):
        file = Path(os.environ.get("TOKENIZER_DIR", "")) / path
        libraries = {".json": tokenizers, ".model": sentencepiece}
        if file.suffix not in libraries:
            raise ValueError(f"{file} is neither a .json nor a .model tokenizer")
        self._content = file.read_bytes()
        self._is_json = file.suffix == ".json"
        self._known_words: dict[str, int] = {}
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)
        library_version = libraries[file.suffix].__version__
        self.version = hashlib.sha256(
            library_version.encode() + self._content
        ).hexdigest()
        self.ignores_spacing = self._is_json and self._encodes_words_alone()

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_model"}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, encoding each distinct word once if spacing is ignored."""
        if not self.ignores_spacing:
            return self._encode_each(texts.to_pylist())
        words, offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._known_words.get, distinct_words, repeat(-1)), np.int64
        )
        n_cached = len(self._known_words)
        new_words = distinct_words[cache_indices < 0].tolist()
        cache_indices[cache_indices < 0] = n_cached + np.arange(len(new_words))
        word_ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        self._known_words.update(zip(new_words, range(n_cached, _REMEMBERED_WORDS)))
        self._known_ids = word_ids[:_REMEMBERED_WORDS]
        ordered_ids = word_ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(offsets), ordered_ids.values
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in separator-delimited batches, with less overhead than `_encode_each`."""
        separator_ids = self._encode_each([_WORD_SEPARATOR]).values.to_numpy()
        joined_batches = [
            _WORD_SEPARATOR.join([*batch, ""])
            for batch in batched(words, _WORDS_PER_RUN)
        ]
        ids = self._encode_each(joined_batches).values.to_numpy()
        word_ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(word_ends) != len(words):
            return self._encode_each(words)
        offsets = np.r_[0, word_ends - np.arange(len(word_ends))].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, word_ends))

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            if self._is_json:
                encodings = self._model.encode_batch_fast(
                    batch, add_special_tokens=False
                )
                chunks.append(
                    pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
                )
            else:
                chunks.append(
                    pa.array(self._model.encode(batch, num_threads=1), _TOKEN_IDS_TYPE)
                )
        return pa.concat_arrays(chunks)

    def _encodes_words_alone(self) -> bool:
        """Return whether the model uses an end-of-word suffix and emits no whitespace tokens."""
        added_tokens = [
            token.content for token in self._model.get_added_tokens_decoder().values()
        ]
        full_text_ids = self._encode_each([_SPACING_PROBE])
        per_word_ids = self._encode_each(_SPACING_PROBE.split())
        return (
            bool(getattr(self._model.model, "end_of_word_suffix", None))
            and all(token.split() == [token] for token in added_tokens)
            and full_text_ids.flatten().equals(per_word_ids.flatten())
        )

    @cached_property
    def _model(self):
        if not self._is_json:
            return sentencepiece.SentencePieceProcessor(model_proto=self._content)
        # Each task has one core; Spark provides the parallelism.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self._content)
        model.no_truncation()
        model.no_padding()
        return model
