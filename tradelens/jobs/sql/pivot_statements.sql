{{pivot}}
