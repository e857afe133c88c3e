"""DataFrame transformations that turn raw crawl data into ratings and features."""
