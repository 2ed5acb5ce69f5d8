SELECT rendering_npi, sha256(coalesce(rendering_npi, '')) AS provider_key,
    billing_npi, provider_name, taxonomies, provider_specialty
FROM provider_list
