"""Text generators for report narratives: a hosted chat model and an offline template-based alternative."""

from __future__ import annotations

import json
import os
import re
import urllib.request
from dataclasses import dataclass
from typing import NamedTuple, Protocol

_CHARACTERS_PER_TOKEN = 4


class CompletionRequest(NamedTuple):
    system_message: str
    prompt: str
    max_tokens: int
    temperature: float


class Narrator(Protocol):
    """A named generator that returns a completion or raises. Must be picklable, as it runs on the executors."""

    name: str

    def narrate(self, request: CompletionRequest) -> str | None: ...


@dataclass(frozen=True)
class ChatModel:
    """Client for a model served from a ``/chat/completions`` endpoint.

    The API key is read from the executors' environment, so it is never serialized into a query plan or task.
    """

    name: str
    base_url: str
    key_variable: str = "TILLROLL_MODEL_KEY"
    timeout_seconds: float = 60

    def narrate(self, request: CompletionRequest) -> str | None:
        body = {
            "model": self.name,
            "messages": [
                {"role": "system", "content": request.system_message},
                {"role": "user", "content": request.prompt},
            ],
            "max_tokens": int(request.max_tokens),
            "temperature": float(request.temperature),
        }
        headers = {"Content-Type": "application/json"}
        if api_key := os.getenv(self.key_variable):
            headers["Authorization"] = f"Bearer {api_key}"
        http_request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/chat/completions",
            json.dumps(body).encode(),
            headers,
        )
        with urllib.request.urlopen(
            http_request, timeout=self.timeout_seconds
        ) as response:
            return json.load(response)["choices"][0]["message"]["content"]


@dataclass(frozen=True)
class TemplateTextGenerator:
    """An offline generator that summarizes the prompt's tables using a five-section template.

    Raises ``ValueError`` if the output would exceed the token limit, so callers can fall back to a shorter template.
    """

    name: str
    max_bullets: int

    def narrate(self, request: CompletionRequest) -> str:
        tables = [
            [
                [cell.strip() or "unknown" for cell in line.split("|")[1:-1]]
                for line in table.splitlines()[1:]
            ]
            for table in re.findall(r"(?m)(?:^\|.*\n?)+", request.prompt)
        ]
        products, holidays, weather, weeks, discounts, cities, frequent_products = (
            tables
        )
        (product, product_sales), (city, city_sales) = products[0], cities[0]
        sections = {
            "Executive Summary": [
                f"Product {product} led with {product_sales}, and city {city} with {city_sales}."
            ],
            "Sales Highlights": [
                *(
                    f"Product **{name}** took {amount}."
                    for name, amount in products[:3]
                ),
                *(
                    f"The days in the week of {week} took {amount}."
                    for week, amount in weeks
                ),
            ],
            "Consumer Behavior": [
                f"Product **{name}** sold on {days} store-days."
                for name, days in frequent_products[:3]
            ],
            "External Influences": [
                f"{' and '.join(categories)}: the average sale was {amount}."
                for *categories, amount in holidays + weather + discounts
            ],
            "Strategic Recommendations": [
                f"Keep product {product} in stock, above all in city {city}."
            ],
        }
        text = "\n\n".join(
            "\n- ".join(
                [
                    f"### {heading}",
                    *(lines[: self.max_bullets] or ["Nothing to report."]),
                ]
            )
            for heading, lines in sections.items()
        )
        if len(text) > _CHARACTERS_PER_TOKEN * request.max_tokens:
            raise ValueError(f"the narrative doesn't fit {request.max_tokens} tokens")
        return text


OFFLINE_TEXT_GENERATORS = (
    TemplateTextGenerator("offline-full", max_bullets=11),
    TemplateTextGenerator("offline-short", max_bullets=3),
    TemplateTextGenerator("offline-headlines", max_bullets=1),
)
