SELECT a.id,
       (a.date_account_created IS NOT DISTINCT FROM b.date_account_created)
   AND (a.timestamp_first_active IS NOT DISTINCT FROM b.timestamp_first_active)
   AND (a.gender IS NOT DISTINCT FROM b.gender)
   AND (a.age IS NOT DISTINCT FROM b.age)
   AND (a.signup_method IS NOT DISTINCT FROM b.signup_method)
   AND (a.signup_flow IS NOT DISTINCT FROM b.signup_flow)
   AND (a.language IS NOT DISTINCT FROM b.language)
   AND (a.affiliate_channel IS NOT DISTINCT FROM b.affiliate_channel)
   AND (a.affiliate_provider IS NOT DISTINCT FROM b.affiliate_provider)
   AND (a.first_affiliate_tracked IS NOT DISTINCT FROM b.first_affiliate_tracked)
   AND (a.signup_app IS NOT DISTINCT FROM b.signup_app)
   AND (a.first_device_type IS NOT DISTINCT FROM b.first_device_type)
   AND (a.first_browser IS NOT DISTINCT FROM b.first_browser) AS same_attributes
FROM train_users a JOIN test_users b ON a.id = b.id
